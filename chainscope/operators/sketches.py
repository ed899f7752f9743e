"""Heavy hitters in one pass, from frequent-item sketches that tasks merge."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from chainscope.functions.text import is_present


def heavy_hitters(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items of `column` (not NULL, not empty) holding at least `support` of all rows, with an
    estimated count within `error` x N of the true count; items under support - error are
    never returned. N counts every row, NULL and empty included.

    A sketch that tracks m items is off by 3.5 / m of the rows at most, which is kept to half of `error`;
    cutting at support - error / 2 then keeps every item at or above `support` and none below support - error.
    """
    most, tracked = math.ceil(1 / (support - error)), math.ceil(7 / error)
    text = F.when(is_present(column), F.col(column))
    sketch = df.select(text.alias("item")).agg(
        F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(item, {most}, {tracked}) FILTER (WHERE item IS NOT NULL)").alias("top"))
    return sketch.select("rows", F.inline("top")).where(F.col("count") >= F.lit(support - error / 2) * F.col("rows")) \
        .select(F.col("item").alias(column), F.col("count").cast("double").alias("est_rows"))

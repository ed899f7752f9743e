"""Ranking: top-k with a rank column, and a rank over all rows that never uses one task.

`top_k` plans as `TakeOrderedAndProject`: every partition keeps its k best rows and only those
k x partitions rows meet, so no full sort happens. The rank is then numbered over at most k rows.

`rank_all` numbers every row of a large result in a total order without a window over the whole
table: a range-partitioned sort, the row count of each partition (one small row per partition),
and a local row number plus the partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from chainscope.operators.lineage import cut_lineage


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in `order`, with `rank` 1..k. `order` must be a total order."""
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*")


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based position in `order` (a total order), computed distributedly."""
    sorted_rows = cut_lineage(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    per_part = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = per_part.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    local = Window.partitionBy("_part").orderBy(*order)
    ranked = sorted_rows.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.row_number().over(local)).cast("int"))
    return ranked.drop("_part", "_offset")

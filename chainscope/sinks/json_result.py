"""Report results: one JSON document per result, an array of arrays with exact integers.

Each row becomes an inner array of its values cast to `variant`, so `decimal(38,0)` totals
are written as JSON integers with every digit and texts as JSON strings. The rows are gathered
into one document in their order; results written this way are bounded summaries (top-k lists,
one row per month or per field), never a table that grows with the ledger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T


def json_document(df: DataFrame, order: str, columns: Sequence[str]) -> DataFrame:
    """One row with `document`: `[[v1, v2, ...], ...]` for the rows of `df` sorted by `order`."""
    row_json = F.to_json(F.array(*[F.col(c).cast("variant") for c in columns]))
    gathered = df.select(F.struct(F.col(order).alias("k"), row_json.alias("j")).alias("r")) \
        .agg(F.array_sort(F.collect_list("r")).alias("rows"))
    return gathered.select(F.concat(F.lit("["), F.concat_ws(",", F.transform("rows", lambda r: r["j"])),
                                    F.lit("]")).alias("document"))


def write_json_result(df: DataFrame, path: str, order: str, columns: Sequence[str], mode: str = "errorifexists") -> None:
    """Write the rows as one JSON document in a single text file under `path`."""
    json_document(df, order, columns).coalesce(1).write.mode(mode).text(path)


def read_json_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written document back as rows: `position` (1-based, document order) and the columns of
    `schema`, each inner value cast from its exact JSON text."""
    doc = spark.read.text(path).select(F.from_json("value", "array<array<string>>").alias("rows"))
    exploded = doc.select(F.posexplode("rows").alias("pos", "row"))
    return exploded.select(
        (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col("row")[i].cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def count_json_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row: the number of inner arrays of a written document."""
    doc = spark.read.text(path).select(F.from_json("value", "array<array<string>>").alias("rows"))
    return doc.agg(F.coalesce(F.sum(F.size("rows")), F.lit(0)).cast("bigint").alias("row_count"))

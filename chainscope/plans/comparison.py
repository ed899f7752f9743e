"""Comparing two exports of the transactions without going through the parts that agree.

An export is stored once, in folders by the range that its hashes lie in, with a digest of every range beside
it. Ranges with equal digests are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chainscope import schemas

KEYS = ["hash", "block_hash"]
RANGE = "hash_range"


def _row_digest(columns: list[str]) -> Column:
    """A digest in which NULL, empty text and values moved to another column all count."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def store_export(txs: DataFrame, root: str, digits: int = 2) -> None:
    """Store an export under a new folder `root`: its rows without copies, and the digests of its ranges. A
    range is the hashes that begin with the same `digits` hex digits."""
    # Dealt out by range and hash, copies are in one task already, so the rows are shuffled once.
    dealt = txs.withColumn(RANGE, F.substring("hash", 1, 2 + digits)).repartitionByRange(RANGE, "hash")
    dealt.dropDuplicates([RANGE, *KEYS]).write.partitionBy(RANGE).option("compression", "zstd").parquet(f"{root}/rows")
    stored = _read_rows(txs.sparkSession, root)
    stored.groupBy(RANGE).agg(F.count(F.lit(1)).alias("n"), F.sum(_row_digest(schemas.TRANSACTIONS.fieldNames()).cast("decimal(38,0)")).alias("digest")) \
        .write.parquet(f"{root}/digests")


def _read_rows(spark: SparkSession, root: str) -> DataFrame:
    stored = f"{schemas.TRANSACTIONS.toDDL()}, {RANGE} string"
    return spark.read.schema(stored).parquet(f"{root}/rows")


def differing_ranges(spark: SparkSession, old: str, new: str) -> list[str]:
    """The ranges whose digests differ. There are at most 16^`digits` of them."""
    before, after = (spark.read.parquet(f"{root}/digests").select(RANGE, F.struct("n", "digest").alias(name)) for root, name in ((old, "old"), (new, "new")))
    return [r[0] for r in before.join(after, RANGE, "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(RANGE).collect()]


def export_differences(spark: SparkSession, old: str, new: str) -> DataFrame:
    """One row for each (hash, block_hash) on which two stored exports differ: `change` is added, removed or
    changed, and `changed_columns` names the columns that hold another value."""
    ranges = differing_ranges(spark, old, new)
    values = [c for c in schemas.TRANSACTIONS.fieldNames() if c not in KEYS]
    sides = [_read_rows(spark, root).where(F.col(RANGE).isin(ranges)).select(*KEYS, F.struct(*values).alias(name))
             for root, name in ((old, "old"), (new, "new"))]
    changed = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in values]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(changed) > 0, "changed")
    return sides[0].join(sides[1], KEYS, "full").withColumn("change", change).where(F.col("change").isNotNull()) \
        .select(*KEYS, "change", F.when(F.col("change") == "changed", F.array_join(changed, ",")).alias("changed_columns"))

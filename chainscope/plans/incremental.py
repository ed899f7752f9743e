"""Keeping tables current by adding export batches instead of recomputing all history.

Each batch is stored by itself (see `chainscope.sinks.batches`), so adding one costs as much as the batch is
large, and delivering it again after a restart changes nothing. Reading combines the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from chainscope import schemas
from chainscope.functions.amounts import parse_wei
from chainscope.functions.time import month_label, month_start
from chainscope.operators.matching import mark_likely
from chainscope.sinks.batches import read_batches, write_batch

MONTHLY_TOTALS = T.StructType([
    T.StructField("month_start", T.DateType()),
    T.StructField("tx_count", T.LongType()),
    T.StructField("total_wei", schemas.WEI),
])


def merge_monthly_totals(root: str, batch_id: int, batch: DataFrame) -> bool:
    """Add a batch's monthly row counts and exact valid wei to the table at `root`; False if the batch
    was merged before."""
    totals = batch.groupBy(month_start("block_timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.coalesce(F.sum(parse_wei("value")), F.lit(0)).cast(schemas.WEI).alias("total_wei"))
    return write_batch(totals, root, batch_id)


def read_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    totals = read_batches(spark, root, MONTHLY_TOTALS).groupBy("month_start").agg(
        F.sum("tx_count").alias("tx_count"), F.sum("total_wei").cast(schemas.WEI).alias("total_wei"))
    return totals.select(month_label("month_start").alias("month"), "tx_count", "total_wei")


def upsert_transactions(root: str, batch_id: int, batch: DataFrame) -> bool:
    """Add a batch keyed by (hash, block_hash) to the table at `root`: its rows replace those of earlier
    batches, which have smaller ids. False if the batch was merged before."""
    return write_batch(batch.dropDuplicates(["hash", "block_hash"]), root, batch_id)


def read_upserted_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The row of the latest batch for each (hash, block_hash).

    Most keys are in one batch only, and their rows are read as they are. Those in several are found by 64-bit
    digests of the keys, and only their rows are shuffled to find the latest.
    """
    rows = read_batches(spark, root, schemas.TRANSACTIONS).where(F.col("hash").isNotNull() & F.col("block_hash").isNotNull())
    key = F.xxhash64("hash", "block_hash")
    several = rows.select(key.alias("key"), "batch_id").groupBy("key") \
        .agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last")).where("first < last").select("key")
    marked = mark_likely(rows, key, several, "_several")
    replaced = marked.where("_several")
    latest = replaced.groupBy("hash", "block_hash").agg(F.max("batch_id").alias("batch_id"))
    return marked.where("not _several").unionByName(replaced.join(latest, ["hash", "block_hash", "batch_id"], "left_semi").select(*marked.columns)) \
        .select(*schemas.TRANSACTIONS.fieldNames())

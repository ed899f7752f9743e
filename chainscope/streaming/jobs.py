"""Structured Streaming jobs over export files landing in a folder.

Every job reads new files with a fixed schema, keeps its progress and state in a checkpoint
folder (state in RocksDB, sized by disk rather than memory, in sessions from `build_session`),
and can be stopped and restarted at any point without losing or double-counting rows:

* Append-only outputs (deduplicated rows, alerts, ingested rows) go to Spark's Parquet file
  sink, whose metadata log makes each micro-batch's files visible exactly once.
* Running aggregates are emitted in update mode to a changelog: each micro-batch writes its
  changed rows to `batch_id=<n>`, a replayed batch rewrites only its own folder, and readers
  take the newest row per key. Late rows of old months simply update their month; nothing is
  dropped for lateness.

`trigger_once=True` processes what has landed and stops (scheduled runs); otherwise the query
keeps running on a processing-time trigger every `interval`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chainscope import schemas
from chainscope.functions.amounts import parse_wei
from chainscope.functions.time import month_label, month_start
from chainscope.operators.lineage import write_and_reread
from chainscope.operators.matching import distinct_addresses
from chainscope.sinks.batches import read_batches, write_batch
from chainscope.sources.export_text import OUTCOME, QUARANTINE, TYPED, check_lines, drop_header_lines

DEFAULT_INTERVAL = "30 seconds"


def read_landing(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """New Parquet files under `path` (any depth) as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _start(writer, checkpoint: str, trigger_once: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime=interval)
    return writer.start()


def _run(query: StreamingQuery, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


class Changelog:
    """A keyed table maintained from update-mode output, one folder per micro-batch."""

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The newest row of every key across all committed micro-batches."""
        rows = read_batches(spark, self.path, schema)
        values = [c for c in schema.fieldNames() if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
        return newest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])


def monthly_tx_count_stream(spark: SparkSession, landing: str, checkpoint: str, output: str,
                            trigger_once: bool = True, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Monthly transaction counts, updated as rows of any month arrive."""
    txs = read_landing(spark, landing, schemas.TRANSACTIONS)
    counts = txs.groupBy(month_start("block_timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("tx_count"))
    log = Changelog(output, ["month_start"])
    writer = counts.writeStream.outputMode("update").foreachBatch(log.write_batch)
    return _run(_start(writer, checkpoint, trigger_once, interval), trigger_once)


def read_monthly_tx_count(spark: SparkSession, output: str) -> DataFrame:
    rows = Changelog(output, ["month_start"]).read(
        spark, T.StructType([T.StructField("month_start", T.DateType()), T.StructField("tx_count", T.LongType())]))
    return rows.select(month_label("month_start").alias("month"), "tx_count")


def contract_value_stream(spark: SparkSession, landing: str, contracts: DataFrame, checkpoint: str,
                          output: str, trigger_once: bool = True, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Running transaction count and exact value per contract (stream joined to a fixed table, which is
    made distinct and stored once)."""
    txs = read_landing(spark, landing, schemas.TRANSACTIONS)
    addresses = write_and_reread(distinct_addresses(contracts), "contract-addresses")
    totals = txs.join(addresses, txs["to_address"] == addresses["address"]).groupBy("address").agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum(parse_wei("value")).alias("total_wei"))
    log = Changelog(output, ["address"])
    writer = totals.writeStream.outputMode("update").foreachBatch(log.write_batch)
    return _run(_start(writer, checkpoint, trigger_once, interval), trigger_once)


def read_contract_value(spark: SparkSession, output: str) -> DataFrame:
    rows = Changelog(output, ["address"]).read(spark, T.StructType([
        T.StructField("address", T.StringType()), T.StructField("tx_count", T.LongType()),
        T.StructField("total_wei", schemas.WEI)]))
    return rows.select("address", "tx_count",
                       F.coalesce("total_wei", F.lit(0)).cast(schemas.WEI).alias("total_wei"))


def miner_totals_stream(spark: SparkSession, landing: str, checkpoint: str, output: str,
                        trigger_once: bool = True, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Blocks and bytes per miner, each block number counted once however often it arrives.

    Block numbers already seen are kept in the streaming deduplication state; each micro-batch
    then writes only its new blocks' per-miner increments, and readers add them up.
    """
    blocks = read_landing(spark, landing, schemas.BLOCKS).select("number", "miner", "size") \
        .dropDuplicates(["number"])

    def write_increments(df: DataFrame, batch_id: int) -> None:
        increments = df.groupBy("miner").agg(F.count(F.lit(1)).alias("blocks"), F.sum("size").alias("total_bytes"))
        write_batch(increments, output, batch_id)

    writer = blocks.writeStream.outputMode("append").foreachBatch(write_increments)
    return _run(_start(writer, checkpoint, trigger_once, interval), trigger_once)


def read_miner_totals(spark: SparkSession, output: str) -> DataFrame:
    increments = read_batches(spark, output, T.StructType.fromDDL("miner string, blocks bigint, total_bytes bigint"))
    return increments.groupBy("miner").agg(F.sum("blocks").alias("blocks"), F.sum("total_bytes").alias("total_bytes"))


def dedup_transactions_stream(spark: SparkSession, landing: str, checkpoint: str, output: str,
                              trigger_once: bool = True, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Each (hash, block_hash) passed on once; later copies in any batch are dropped."""
    txs = read_landing(spark, landing, schemas.TRANSACTIONS).dropDuplicates(["hash", "block_hash"])
    writer = txs.writeStream.outputMode("append").format("parquet").option("path", output)
    return _run(_start(writer, checkpoint, trigger_once, interval), trigger_once)


def scam_alerts_stream(spark: SparkSession, landing: str, scams: DataFrame, checkpoint: str, output: str,
                       trigger_once: bool = True, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """One alert per (hash, block_hash, scam_id) paying a listed address, also across restarts."""
    txs = read_landing(spark, landing, schemas.TRANSACTIONS)
    listed = scams.where(F.col("address").isNotNull()).select("address", "scam_id").distinct()
    alerts = txs.join(listed, txs["to_address"] == listed["address"]).select(
        "hash", "block_hash", "to_address", "scam_id", parse_wei("value").alias("wei"), "block_timestamp") \
        .dropDuplicates(["hash", "block_hash", "scam_id"])
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", output)
    return _run(_start(writer, checkpoint, trigger_once, interval), trigger_once)


def ingest_transaction_files_stream(spark: SparkSession, landing: str, checkpoint: str, output: str,
                                    trigger_once: bool = True, max_files: int | None = None,
                                    interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Transaction export text files as they land, each file once, typed by position; lines
    with bad integers go to `ingest_outcome=quarantine` beside the typed rows."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    lines = reader.text(landing).withColumnRenamed("value", "line")
    checked = check_lines(drop_header_lines(lines, schemas.header_line(schemas.TRANSACTIONS)),
                          schemas.TYPED_TRANSACTIONS, 12, wei_fields=["value"])
    out = checked.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))) \
        .withColumn(OUTCOME, F.when(F.col("reason").isNull(), F.lit(TYPED)).otherwise(F.lit(QUARANTINE)))
    writer = out.writeStream.outputMode("append").format("parquet").option("path", output).partitionBy(OUTCOME)
    return _run(_start(writer, checkpoint, trigger_once, interval), trigger_once)


def read_ingested_transactions(spark: SparkSession, output: str) -> DataFrame:
    """The typed rows; none, if no text with good lines has arrived."""
    stored = T.StructType([*schemas.TYPED_TRANSACTIONS.fields, T.StructField(OUTCOME, T.StringType())])
    return spark.read.schema(stored).parquet(output).where(F.col(OUTCOME) == TYPED) \
        .select(*schemas.TYPED_TRANSACTIONS.fieldNames())


def confirmed_transactions_stream(spark: SparkSession, landing: str, blocks_landing: str, checkpoint: str, output: str,
                                  trigger_once: bool = True, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Each (hash, block_hash) passed on once, as soon as both the transaction and its block have arrived.

    Either may come first and be any time late, so both sides are kept as state and none of it expires;
    only the columns passed on are kept. Copies are dropped before the join.
    """
    txs = read_landing(spark, landing, schemas.TRANSACTIONS) \
        .select("hash", "block_hash", "block_number", "from_address", "to_address", "value").dropDuplicates(["hash", "block_hash"])
    blocks = read_landing(spark, blocks_landing, schemas.BLOCKS) \
        .select("number", F.col("hash").alias("of_block"), "miner").dropDuplicates(["number"])
    confirmed = txs.join(blocks, (F.col("block_number") == F.col("number")) & (F.col("block_hash") == F.col("of_block"))) \
        .drop("number", "of_block")
    writer = confirmed.writeStream.outputMode("append").format("parquet").option("path", output)
    return _run(_start(writer, checkpoint, trigger_once, interval), trigger_once)


def read_confirmed_transactions(spark: SparkSession, output: str) -> DataFrame:
    fields = "hash string, block_hash string, block_number bigint, from_address string, to_address string, value string, miner string"
    return spark.read.schema(fields).parquet(output)

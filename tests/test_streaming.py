"""Streaming jobs fed in two stages with a stop and restart in between, against batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chainscope import schemas
from chainscope.functions.text import export_line
from chainscope.plans import activity
from chainscope.sources import tables
from chainscope.streaming import jobs as streams
from tests.conftest import DATA_ROOT

SMALL = os.path.join(DATA_ROOT, "sf0.001")


def _stages(df, seed=3):
    tagged = df.withColumn("_s", F.floor(F.rand(seed) * 2))
    return [tagged.where(F.col("_s") == s).drop("_s") for s in (0, 1)]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_monthly_counts_survive_restart_and_late_rows(spark, scratch):
    txs = tables.read_transactions(spark, SMALL)
    first, second = _stages(txs)
    first.write.parquet(f"{scratch}/land/a")
    streams.monthly_tx_count_stream(spark, f"{scratch}/land", f"{scratch}/ck", f"{scratch}/out")
    second.unionByName(first.limit(5)).write.parquet(f"{scratch}/land/b")
    streams.monthly_tx_count_stream(spark, f"{scratch}/land", f"{scratch}/ck", f"{scratch}/out")
    streams.monthly_tx_count_stream(spark, f"{scratch}/land", f"{scratch}/ck", f"{scratch}/out")
    expected = activity.monthly_tx_count(txs.unionByName(first.limit(5)))
    assert _rows(streams.read_monthly_tx_count(spark, f"{scratch}/out")) == _rows(expected)


def test_dedup_and_miner_totals_drop_copies_across_batches(spark, scratch):
    txs = tables.read_transactions(spark, SMALL)
    first, second = _stages(txs)
    first.write.parquet(f"{scratch}/tx/a")
    streams.dedup_transactions_stream(spark, f"{scratch}/tx", f"{scratch}/ck1", f"{scratch}/dedup")
    second.unionByName(first).write.parquet(f"{scratch}/tx/b")
    streams.dedup_transactions_stream(spark, f"{scratch}/tx", f"{scratch}/ck1", f"{scratch}/dedup")
    assert _rows(spark.read.parquet(f"{scratch}/dedup")) == _rows(txs.dropDuplicates(["hash", "block_hash"]))

    blocks = tables.read_blocks(spark, SMALL)
    b1, b2 = _stages(blocks)
    b1.write.parquet(f"{scratch}/bl/a")
    streams.miner_totals_stream(spark, f"{scratch}/bl", f"{scratch}/ck2", f"{scratch}/miners")
    b2.unionByName(b1).write.parquet(f"{scratch}/bl/b")
    streams.miner_totals_stream(spark, f"{scratch}/bl", f"{scratch}/ck2", f"{scratch}/miners")
    expected = blocks.dropDuplicates(["number"]).groupBy("miner").agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("size").alias("total_bytes"))
    assert _rows(streams.read_miner_totals(spark, f"{scratch}/miners")) == _rows(expected)


def test_ingested_files_are_processed_once(spark, scratch):
    txs = tables.read_transactions(spark, SMALL)
    header = schemas.header_line(schemas.TRANSACTIONS)
    for i, part in enumerate(_stages(txs)):
        lines = spark.createDataFrame([(header,)], "line string").unionByName(
            part.select(export_line(schemas.TRANSACTIONS).alias("line")))
        lines.coalesce(1).write.text(f"{scratch}/files/{i}")
        streams.ingest_transaction_files_stream(spark, f"{scratch}/files", f"{scratch}/ck", f"{scratch}/typed")
    streams.ingest_transaction_files_stream(spark, f"{scratch}/files", f"{scratch}/ck", f"{scratch}/typed")
    got = streams.read_ingested_transactions(spark, f"{scratch}/typed")
    valid = txs.where("trim(value) rlike '^[+]?0*[0-9]{1,38}$'")
    assert got.count() == valid.count()
    assert _rows(got.select("hash", "block_hash")) == _rows(valid.select("hash", "block_hash"))


def test_continuous_query_keeps_up_and_stops_cleanly(spark, scratch):
    txs = tables.read_transactions(spark, SMALL)
    scams = tables.read_scam_listings(spark, SMALL)
    txs.write.parquet(f"{scratch}/land/a")
    query = streams.scam_alerts_stream(spark, f"{scratch}/land", scams, f"{scratch}/ck", f"{scratch}/alerts",
                                       trigger_once=False, interval="1 second")
    try:
        query.processAllAvailable()
        txs.write.parquet(f"{scratch}/land/b")
        query.processAllAvailable()
    finally:
        query.stop()
    alerts = spark.read.parquet(f"{scratch}/alerts")
    listed = scams.select("address", "scam_id").distinct()
    expected = txs.join(listed, txs["to_address"] == listed["address"]).select("hash", "block_hash", "scam_id").distinct()
    assert _rows(alerts.select("hash", "block_hash", "scam_id")) == _rows(expected)


def test_readers_before_any_batch_are_empty(spark, scratch):
    assert streams.read_monthly_tx_count(spark, f"{scratch}/nothing").count() == 0
    assert streams.read_miner_totals(spark, f"{scratch}/nothing").count() == 0

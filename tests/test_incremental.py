"""Batches: replays change nothing, later rows replace earlier ones, and an interrupted batch
stays invisible."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chainscope import schemas
from chainscope.plans import activity, comparison, incremental
from chainscope.sources import tables
from tests.conftest import DATA_ROOT, tx_row

SMALL = os.path.join(DATA_ROOT, "sf0.001")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_monthly_totals_after_a_replay_and_an_interrupted_batch(spark, scratch):
    txs = tables.read_transactions(spark, SMALL)
    parts = [txs.where(F.col("block_number") % 3 == i) for i in range(3)]
    assert incremental.read_monthly_totals(spark, scratch).count() == 0
    assert incremental.merge_monthly_totals(scratch, 2, parts[2]) and incremental.merge_monthly_totals(scratch, 0, parts[0])
    before = _rows(incremental.read_monthly_totals(spark, scratch))
    # The writer stops when part of its data is there and the batch is not complete.
    incremental.read_batches(spark, scratch, incremental.MONTHLY_TOTALS).drop("batch_id").write.parquet(f"{scratch}/batch_id=1")
    os.remove(f"{scratch}/batch_id=1/_SUCCESS")
    assert _rows(incremental.read_monthly_totals(spark, scratch)) == before
    assert incremental.merge_monthly_totals(scratch, 1, parts[1])
    assert not incremental.merge_monthly_totals(scratch, 0, parts[0])
    summary = activity.monthly_activity_summary(txs).select("month", "tx_count", "total_wei")
    assert _rows(incremental.read_monthly_totals(spark, scratch)) == _rows(summary)


def test_upsert_replaces_by_key_and_ignores_replays(spark, scratch):
    first = spark.createDataFrame([tx_row("0xa", "1", 1, 1, 10, hash="h1", block_hash="b1", block_number=5),
                                   tx_row("0xa", "2", 1, 1, 10, hash="h2", block_hash="b1", block_number=5)],
                                  schemas.TRANSACTIONS)
    # A later export of h1 in the same block with a corrected value, and h1 again in another block.
    second = spark.createDataFrame([tx_row("0xa", "9", 1, 1, 10, hash="h1", block_hash="b1", block_number=5),
                                    tx_row("0xa", "9", 1, 1, 10, hash="h1", block_hash="b7", block_number=250)],
                                   schemas.TRANSACTIONS)
    assert incremental.upsert_transactions(scratch, 1, first)
    assert incremental.upsert_transactions(scratch, 2, second)
    assert not incremental.upsert_transactions(scratch, 1, first)
    got = {(r.hash, r.block_hash): r.value for r in incremental.read_upserted_transactions(spark, scratch).collect()}
    assert got == {("h1", "b1"): "9", ("h2", "b1"): "2", ("h1", "b7"): "9"}


def test_only_differing_ranges_are_compared(spark, scratch):
    row = lambda i, **kw: tx_row("0xa", "1", 1, 1, 10, **{"hash": f"0x{i:02x}", **kw})
    table = lambda rows: spark.createDataFrame(rows, schemas.TRANSACTIONS).repartition(3)
    comparison.store_export(table([row(i) for i in range(60)] + [row(5)] * 3), f"{scratch}/old")
    new = [row(i) for i in range(1, 60) if i not in (8, 9)] + [row(61), row(8, nonce=None), row(9, from_address="")]
    comparison.store_export(table(new), f"{scratch}/new")
    assert sorted(comparison.differing_ranges(spark, f"{scratch}/old", f"{scratch}/new")) == ["0x00", "0x08", "0x09", "0x3d"]
    found = lambda a, b: {(r.hash, r.change, r.changed_columns) for r in comparison.export_differences(spark, f"{scratch}/{a}", f"{scratch}/{b}").collect()}
    changed = {("0x08", "changed", "nonce"), ("0x09", "changed", "from_address")}
    assert found("old", "new") == changed | {("0x00", "removed", None), ("0x3d", "added", None)}
    assert found("new", "old") == changed | {("0x00", "added", None), ("0x3d", "removed", None)}
    assert found("old", "old") == set()

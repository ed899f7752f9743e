"""Tables that keep one of several copies, and how much of them is shuffled for it."""

from __future__ import annotations

import re

from chainscope import schemas
from chainscope.plans import comparison, enriched, incremental
from tests.conftest import block_row, tx_row


def _txs(spark, rows):
    return spark.createDataFrame([tx_row(to, "1", 1, price, 1514764800, hash=h, block_hash=b, block_number=n, transaction_index=i, from_address=sender)
                                  for h, b, n, to, price, i, sender in rows], schemas.TRANSACTIONS)


def _blocks(spark, *hashes):
    return spark.createDataFrame([block_row("0x", "0x", "0x", "0x", "0x", "0x01", 1, hash=h, number=i) for i, h in enumerate(hashes)], schemas.BLOCKS)


def _written_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


ROWS = [("0x1", "known", 5, "0xc", 1, 0, "0xa"), ("0x1", "orphan", 4, "0xc", 1, 0, "0xa"), ("0x2", "orphan", 4, "0xc", 1, 1, "0xb"),
        ("0x2", "orphan", 4, "0xc", 1, 1, "0xb"), ("0x3", "known", 5, "0xc", 1, 2, "0xb"), ("0x4", "known", 5, "0xc", 1, 3, "0xa")]


def test_enriched_transactions_match_only_disputed_ones_to_blocks(spark):
    listed = spark.createDataFrame([("0xc", None, None, None, None)], schemas.CONTRACTS)
    rows = enriched.enrich_transactions(_txs(spark, ROWS), _blocks(spark, "known"), listed, spark.createDataFrame([], schemas.SCAM_LISTINGS))
    assert sorted((r["hash"], r["to_contract"], r["to_scam"]) for r in rows.collect()) == [(f"0x{i}", True, False) for i in range(1, 5)]
    assert "Union" in _written_plan(rows)


def _shuffled_rows(plan, column):
    """Rows that the shuffles of an executed plan wrote with a column of this name."""
    named = plan.nodeName() == "Exchange" and re.search(rf"\b{column}#", plan.output().mkString(" "))
    children = plan.children()
    return (plan.metrics().apply("shuffleRecordsWritten").value() if named else 0) + sum(_shuffled_rows(children.apply(i), column) for i in range(children.size()))


def test_only_rows_in_several_batches_are_shuffled_for_the_latest(spark, scratch):
    incremental.upsert_transactions(scratch, 1, _txs(spark, [("0x1", "b", 1, "0xc", 1, 0, "0xa"), ("0x2", "b", 1, "0xc", 1, 0, "0xa")]))
    incremental.upsert_transactions(scratch, 2, _txs(spark, [("0x1", "b", 1, "0xc", 9, 0, "0xa"), ("0x3", "b", 1, "0xc", 3, 0, "0xa")]))
    table = incremental.read_upserted_transactions(spark, scratch)
    assert sorted((r["hash"], r["gas_price"]) for r in table.collect()) == [("0x1", 9), ("0x2", 1), ("0x3", 3)]
    assert "Union" in _written_plan(table)


def test_copies_of_an_export_are_stored_once_after_one_shuffle(spark, scratch, monkeypatch):
    plans = []
    partition_by = type(spark.range(0).write).partitionBy
    monkeypatch.setattr(type(spark.range(0).write), "partitionBy", lambda writer, *columns: plans.append(
        writer._df._jdf.queryExecution().executedPlan().toString()) or partition_by(writer, *columns))
    comparison.store_export(_txs(spark, ROWS * 3).repartition(5), f"{scratch}/export")
    assert spark.read.parquet(f"{scratch}/export/rows").count() == 5
    assert plans[0].count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plans[0]

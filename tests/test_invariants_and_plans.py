"""Invariants that tie the analyses together, and properties of their physical plans."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainscope import jobs
from chainscope.functions.amounts import parse_wei
from chainscope.sources import tables
from tests.conftest import ODD_DIR as ODD


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_series_add_up(spark):
    txs = tables.read_transactions(spark, ODD)
    n = txs.count()
    valid_sum = txs.agg(F.sum(parse_wei("value"))).first()[0]
    assert sum(r.tx_count for r in jobs.monthly_tx_count(spark, ODD).collect()) == n
    ratios = sum(r.value_ratio for r in jobs.monthly_value_over_total_count(spark, ODD).collect())
    assert math.isclose(ratios, float(valid_sum) / n, rel_tol=1e-12)


def test_scam_totals_agree(spark):
    by_address = sum(r.total_wei for r in jobs.scam_value_by_address(spark, ODD).collect())
    by_month = sum(r.total_wei for r in jobs.monthly_scam_value(spark, ODD).collect())
    assert by_address == by_month and by_address > Decimal(0)


@pytest.mark.parametrize("name", ["monthly_scam_value", "top_contracts_by_value", "miner_ranking_full",
                                  "gas_price_outliers", "address_case_conflicts"])
def test_results_do_not_depend_on_partitioning_or_zone(spark, name):
    def run():
        return sorted(map(tuple, getattr(jobs, name)(spark, ODD).collect()), key=repr)
    base = run()
    previous = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert run() == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous[0])
        spark.conf.set("spark.sql.session.timeZone", previous[1])


def test_one_scan_and_no_python(spark):
    for name in ["monthly_value_over_total_count", "block_hex_overhead", "peak_month", "monthly_activity_summary"]:
        plan = _plan(getattr(jobs, name)(spark, ODD))
        assert plan.count("FileScan parquet") == 1, name
        assert "EvalPython" not in plan and "MapInPandas" not in plan, name


def test_top_k_without_a_full_sort_and_pruned_columns(spark):
    plan = _plan(jobs.top_contracts_by_value(spark, ODD))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<to_address:string,value:string>" in plan
    assert "EvalPython" not in plan

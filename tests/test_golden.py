"""Each analysis on the hand-computed fixture, including where the tempting reading differs."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from chainscope.plans import activity, contracts, miners, scams, steps, storage


def rows(df):
    return [tuple(r) for r in df.collect()]


def as_set(df):
    return sorted(rows(df), key=repr)


def test_monthly_tx_count_keeps_empty_recipient(golden):
    got = as_set(activity.monthly_tx_count(golden["txs"]))
    assert got == sorted([("12/2017", 2), ("01/2018", 4), ("02/2018", 2)], key=repr)


def test_value_ratio_divides_every_month_by_the_whole_table(golden):
    got = dict(rows(activity.monthly_value_over_total_count(golden["txs"])))
    assert got["12/2017"] == pytest.approx(1.25e18, rel=1e-15)
    assert got["01/2018"] == pytest.approx(1.25e18, rel=1e-15)
    assert got["02/2018"] == pytest.approx(5.0, rel=1e-15)


def test_true_monthly_mean_differs(golden):
    got = dict(rows(activity.monthly_avg_value(golden["txs"])))
    assert got == pytest.approx({"12/2017": 5e18, "01/2018": 2.5e18, "02/2018": 20.0}, rel=1e-15)


def test_top_contracts_exact_case_sensitive_and_repeated(golden):
    got = rows(contracts.top_contracts_by_value(golden["txs"], golden["contracts"]))
    assert got == [(1, "0xaa", Decimal(20000000000000000003)), (2, "0xbb", Decimal(5)), (3, "0xbb", Decimal(5))]


def test_top_miners_tie_breaks_by_miner(golden):
    assert rows(miners.top_miners_by_size(golden["blocks"])) == [(1, "0x01", 700), (2, "0x02", 700)]


def test_scam_totals_multiply_by_listings(golden):
    assert as_set(scams.scam_value_by_address(golden["txs"], golden["scams"])) == \
        [("0xcc", Decimal(330)), ("0xdd", Decimal(30))]
    assert rows(scams.top_scams_by_value(golden["txs"], golden["scams"])) == \
        [(1, 1, Decimal(660)), (2, 2, Decimal(360))]
    assert as_set(scams.monthly_scam_value(golden["txs"], golden["scams"])) == \
        [("01/2018", Decimal(300)), ("02/2018", Decimal(60))]


def test_dedup_scam_views_count_each_transaction_once(golden):
    assert rows(scams.top_scams_dedup(golden["txs"], golden["scams"])) == [(1, 2, Decimal(140)), (2, 1, Decimal(110))]
    assert as_set(scams.monthly_scam_value_dedup(golden["txs"], golden["scams"])) == \
        [("01/2018", Decimal(100)), ("02/2018", Decimal(40))]


def test_gas_price_sum_and_mean(golden):
    assert as_set(contracts.monthly_gas_price_sum(golden["txs"])) == \
        sorted([("12/2017", Decimal(30)), ("01/2018", Decimal(200)), ("02/2018", Decimal(130))], key=repr)
    assert dict(rows(contracts.monthly_avg_gas_price(golden["txs"]))) == \
        {"12/2017": 15.0, "01/2018": 50.0, "02/2018": 65.0}


def test_contract_gas_counts_repeated_listing_twice(golden):
    assert as_set(contracts.monthly_contract_gas(golden["txs"], golden["contracts"])) == \
        sorted([("12/2017", 260), ("01/2018", 300)], key=repr)
    assert rows(contracts.avg_contract_gas(golden["txs"], golden["contracts"])) == [(140.0,)]


def test_watchlist_gas(golden):
    got = contracts.watchlist_contract_gas(golden["txs"], golden["contracts"], ["0xaa", "0xbb", "0xcc", "0xee"])
    assert as_set(got) == [("0xaa", 400), ("0xbb", 160)]


def test_top_contract_gas_and_comparison(golden):
    assert as_set(contracts.top_contract_gas(golden["txs"], golden["contracts"])) == \
        [("0xaa", 400, 200.0), ("0xbb", 160, 80.0)]
    assert as_set(contracts.top_contract_gas_vs_average(golden["txs"], golden["contracts"])) == \
        [("0xaa", 400, 200.0, 140.0, True, True), ("0xbb", 160, 80.0, 140.0, True, False)]


def test_hex_overhead_always_drops_two_characters(golden):
    got = dict(rows(storage.block_hex_overhead(golden["blocks"])))
    assert got == {"sha3_uncles": 24, "logs_bloom": 40, "transactions_root": 12, "state_root": 16,
                   "receipts_root": 28}


def test_storage_savings_in_bytes(golden, spark):
    file_bytes = spark.createDataFrame([(1000,)], "file_bytes bigint")
    got = rows(storage.storage_savings(storage.block_hex_overhead(golden["blocks"]), file_bytes))
    assert got == [(15.0, 1000, 985.0)]


def test_peak_and_chronological_order(golden):
    peaks = {r[0]: (r[1], r[2]) for r in rows(activity.peak_month(golden["txs"]))}
    assert peaks["tx_count"] == ("01/2018", 4.0)
    assert peaks["gas_price_sum"] == ("01/2018", 200.0)
    assert peaks["value_ratio"][0] == "12/2017"
    assert rows(activity.chronological_series(golden["txs"])) == [
        ("12/2017", 2, datetime.date(2017, 12, 1)), ("01/2018", 4, datetime.date(2018, 1, 1)),
        ("02/2018", 2, datetime.date(2018, 2, 1))]


def test_empty_matches_give_no_rows(golden, spark):
    none = golden["contracts"].where("address = 'nothing'")
    assert rows(contracts.avg_contract_gas(golden["txs"], none)) == []
    assert rows(contracts.top_contract_gas_vs_average(golden["txs"], none)) == []
    empty_blocks = golden["blocks"].limit(0)
    assert rows(storage.block_hex_overhead(empty_blocks)) == []
    file_bytes = spark.createDataFrame([(1000,)], "file_bytes bigint")
    assert rows(storage.storage_savings(storage.block_hex_overhead(empty_blocks), file_bytes)) == [(None, 1000, None)]


def test_results_do_not_depend_on_broadcasts(golden, spark):
    small = {
        "top": rows(contracts.top_contracts_by_value(golden["txs"], golden["contracts"])),
        "gas": as_set(contracts.monthly_contract_gas(golden["txs"], golden["contracts"])),
        "scam": as_set(scams.monthly_scam_value(golden["txs"], golden["scams"])),
        "pairs": as_set(scams.join_tx_to_scams(golden["txs"], golden["scams"])),
    }
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rows(contracts.top_contracts_by_value(golden["txs"], golden["contracts"])) == small["top"]
        assert as_set(contracts.monthly_contract_gas(golden["txs"], golden["contracts"])) == small["gas"]
        assert as_set(scams.monthly_scam_value(golden["txs"], golden["scams"])) == small["scam"]
        assert as_set(scams.join_tx_to_scams(golden["txs"], golden["scams"])) == small["pairs"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_empty_address_matches_empty_listing(golden, spark):
    from chainscope import schemas
    with_empty = golden["scams"].unionByName(spark.createDataFrame(
        [(9, "n", None, "ETH", "Scam", None, "", None, "Active")], schemas.SCAM_LISTINGS))
    got = dict(rows(scams.scam_value_by_address(golden["txs"], with_empty)))
    assert got[""] == Decimal(7)


def test_eleven_tied_miners_keep_the_ten_smallest(golden, spark):
    from chainscope import schemas
    from tests.conftest import block_row
    blocks = spark.createDataFrame([block_row("0x", "0x", "0x", "0x", "0x", f"0x{i:02d}", 100, number=i)
                                    for i in range(11)], schemas.BLOCKS)
    got = [r.miner for r in miners.top_miners_by_size(blocks).collect()]
    assert got == [f"0x{i:02d}" for i in range(10)]


def test_hex_field_audit_counts(golden, spark):
    from chainscope import schemas
    from tests.conftest import block_row
    # Made-up malformed values: a NULL state root and a non-hex receipts root.
    extra = spark.createDataFrame([block_row("0xab", "0x00", "0xab", None, "0xzz", "0x03", 1, number=4)], schemas.BLOCKS)
    got = {r.field: tuple(r)[1:] for r in storage.hex_field_audit(golden["blocks"].unionByName(extra)).collect()}
    # rows, null, empty, bare 0x, missing prefix, non-hex
    assert got["sha3_uncles"] == (4, 0, 0, 0, 1, 0)
    assert got["logs_bloom"] == (4, 0, 0, 0, 0, 0)
    assert got["transactions_root"] == (4, 0, 0, 1, 1, 0)
    assert got["state_root"] == (4, 1, 1, 0, 0, 0)
    assert got["receipts_root"] == (4, 0, 0, 1, 0, 1)


def test_payments_keyed_by_scam_id(golden):
    got = sorted((r.scam_id, r.payment.address, r.payment.month, int(r.payment.wei))
                 for r in steps.project_rekey(golden["txs"], golden["scams"]).collect())
    assert got == sorted([(1, "0xcc", "01/2018", 100)] * 2 + [(1, "0xcc", "02/2018", 10)] * 2
                         + [(2, "0xcc", "01/2018", 100), (2, "0xcc", "02/2018", 10), (2, "0xdd", "02/2018", 30)])

"""Balances, sessions, clean transactions, listings in force, cohorts and sets of contracts on small tables
built here; the same analyses are compared with SQL over whole tables elsewhere."""

from __future__ import annotations

import datetime
import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chainscope import jobs, schemas
from chainscope.plans import activity, contracts, enriched
from chainscope.sources import tables
from tests.conftest import DATA_ROOT, ODD_DIR, tx_row

DAY = 86_400
JANUARY = 1514764800


def _txs(spark, rows):
    """Transactions from (sender, recipient, value, time) with a hash each."""
    return spark.createDataFrame([tx_row(to, value, 10, 2, ts, from_address=sender, hash=f"0x{i}")
                                  for i, (sender, to, value, ts) in enumerate(rows)], schemas.TRANSACTIONS)


def _contracts(spark, rows):
    return spark.createDataFrame([(address, erc20, erc721, 1, at) for address, erc20, erc721, at in rows], schemas.CONTRACTS)


def test_a_rerun_replaces_the_clean_table_and_a_month_is_read_alone(spark, scratch):
    made = lambda rows: enriched.enrich_transactions(
        _txs(spark, rows), spark.createDataFrame([], schemas.BLOCKS), _contracts(spark, [("b", True, None, None)] * 2),
        spark.createDataFrame([], schemas.SCAM_LISTINGS))
    enriched.write_enriched_transactions(made([("a", "b", "1", JANUARY), ("a", "b", "2", JANUARY + 40 * DAY)]), scratch)
    enriched.write_enriched_transactions(made([("a", "b", "3", JANUARY), ("a", None, "x", JANUARY)]), scratch)
    rows = enriched.read_enriched_transactions(spark, scratch).collect()
    assert {(r.month, r.wei, r.to_contract, r.to_scam) for r in rows} == {("01/2018", 3, True, False), ("01/2018", None, False, False)}
    january = enriched.read_enriched_transactions(spark, scratch, "01/2018")
    assert january.count() == 2 and enriched.read_enriched_transactions(spark, scratch, "02/2018").count() == 0
    assert "PartitionFilters: [isnotnull(month_start" in january._jdf.queryExecution().toString()


def test_the_listing_in_force_equals_a_plain_search(spark):
    random.seed(3)
    at = lambda seconds: datetime.datetime.fromtimestamp(seconds, datetime.timezone.utc)
    # One contract takes nearly all transactions and has many listings, some of them at the same time.
    listed = [("busy", random.choice([True, False, None]), random.choice([True, None]), random.choice([None, JANUARY + random.randint(0, 40) / 2]))
              for _ in range(60)] + [("quiet", True, False, None), ("late", True, None, JANUARY + 99)]
    sent = [("s", random.choice(["busy"] * 30 + ["quiet", "late", "other", None]), "1", JANUARY + random.randint(-2, 25)) for _ in range(600)]
    flags = lambda found, i: None if not (known := [row[i] for row in found if row[i] is not None]) else any(known)
    want = Counter()
    for _, to, _, ts in sent:
        own = [row for row in listed if row[0] == to]
        earlier = [row for row in own if row[3] is not None and row[3] <= ts]
        latest = max((row[3] for row in earlier), default=None)
        found = [row for row in earlier if row[3] == latest]
        if own:
            want[to, latest, flags(found, 1), flags(found, 2)] += 1
    table = _contracts(spark, [(a, x, y, t if t is None else at(t)) for a, x, y, t in listed])
    got = contracts.contract_listing_in_force(_txs(spark, sent), table) \
        .withColumn("t", F.unix_micros("listed_at") / 1e6).collect()
    assert Counter((r.to_address, r.t, r.is_erc20, r.is_erc721) for r in got) == want


def test_contracts_used_together_equal_counting_all_sets(spark):
    random.seed(5)
    uses = {f"s{i}": {random.choice("abcdef") for _ in range(random.randint(1, 4))} for i in range(200)}
    rows = [(sender, to, "1", JANUARY) for sender, own in uses.items() for to in own for _ in range(2)] + [("s0", "x", "1", JANUARY), ("s1", "", "1", JANUARY)]
    table = _contracts(spark, [(address, None, None, None) for address in ["", *"abcdef", "a", "z"]])
    share = {c: sum(c in own for own in uses.values()) / 200 for c in "abcdef"}
    sets = Counter(chosen for own in uses.values() for n in range(2, 7) for chosen in combinations(sorted(own), n))
    want = {",".join(chosen): (len(chosen), n) for chosen, n in sets.items() if n * 100 >= 5 * 200}
    got = {r.contracts: r for r in contracts.contracts_used_together(_txs(spark, rows), table, least_percent=5).collect()}
    assert {key: (r.set_size, r.senders) for key, r in got.items()} == want
    for key, r in got.items():
        expected = 1.0
        for c in key.split(","):
            expected *= share[c]
        assert r.lift == pytest.approx(r.senders / 200 / expected)
    assert contracts.contracts_used_together(_txs(spark, rows), table.limit(0)).count() == 0


@pytest.mark.parametrize("data_dir", [os.path.join(DATA_ROOT, "sf0.001"), ODD_DIR])
def test_sender_overlap_is_within_its_error(spark, data_dir):
    senders = {}
    for r in tables.read_transactions(spark, data_dir).select(activity.timefn.epoch_to_month("block_timestamp").alias("month"), "from_address").distinct().collect():
        senders.setdefault(r.month, set()).add(r.from_address)
    got = {(r.month_a, r.month_b): r.shared_senders_est for r in jobs.monthly_sender_overlap(spark, data_dir).collect()}
    in_order = sorted(senders, key=lambda month: month[3:] + month[:2])
    assert set(got) == set(combinations(in_order, 2))
    for (a, b), estimate in got.items():
        assert abs(estimate - len(senders[a] & senders[b])) <= 0.05 * max(len(senders[a]), len(senders[b]))


def test_sender_overlap_from_full_sketches(spark):
    # 200,000 senders a month, of whom half are in both: far more than a sketch holds.
    rows = spark.range(300_000).select(F.col("id").cast("string").alias("from_address"), F.explode(F.array_compact(F.array(
        F.when(F.col("id") < 200_000, F.lit(JANUARY)), F.when(F.col("id") >= 100_000, F.lit(JANUARY + 40 * DAY))))).alias("block_timestamp"))
    only, = activity.sender_overlap(activity.sender_summaries(rows)).collect()
    assert (only.month_a, only.month_b) == ("01/2018", "02/2018") and only.shared_senders_est == pytest.approx(100_000, abs=10_000)

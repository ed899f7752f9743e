"""Approximate and sampled analyses against their exact counterparts and stated bounds."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import duckdb

from chainscope import jobs
from tests.conftest import DATA_ROOT

SMALL = os.path.join(DATA_ROOT, "sf0.01")
MONTH = "strftime(make_timestamp(block_timestamp * 1000000), '%m/%Y')"


def _duck(sql):
    return duckdb.connect().execute(sql.replace("TXS", f"read_parquet('{SMALL}/ledger_txs.parquet')")).fetchall()


def test_distinct_senders_within_five_percent(spark):
    exact = dict(_duck(f"SELECT {MONTH}, count(DISTINCT from_address) FROM TXS GROUP BY 1"))
    got = {r.month: r.senders_est for r in jobs.approx_monthly_distinct_senders(spark, SMALL).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_within_one_percent_of_positions(spark):
    prices = defaultdict(list)
    for month, price in _duck(f"SELECT {MONTH}, gas_price FROM TXS"):
        prices[month].append(price)
    got = {r.month: (r.p50, r.p90) for r in jobs.approx_monthly_gas_price_quantiles(spark, SMALL).collect()}
    assert set(got) == set(prices)
    for month, values in prices.items():
        values.sort()
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        for q, value in zip((0.5, 0.9), got[month]):
            pos = math.ceil(q * n)
            window = values[max(0, pos - 1 - slack): pos + slack]
            assert value in window, (month, q)


def test_sample_rate_per_month_and_rerun(spark):
    counts = dict(_duck(f"SELECT {MONTH}, count(*) FROM TXS GROUP BY 1"))
    sample = jobs.sample_transactions_by_month(spark, SMALL)
    kept = Counter(r.month for r in sample.select("month").collect())
    for month, n in counts.items():
        assert abs(kept.get(month, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    again = jobs.sample_transactions_by_month(spark, SMALL)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))

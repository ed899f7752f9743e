"""Models: held-out quality of the scam score, and the shape of the forecast."""

from __future__ import annotations

import datetime
import os

from chainscope import jobs
from chainscope.plans import models
from chainscope.sources import tables
from tests.conftest import DATA_ROOT

LARGEST = os.path.join(DATA_ROOT, "sf0.1")


def test_scam_score_ranks_held_out_scams_first(spark):
    scores = jobs.scam_address_classifier(spark, LARGEST)
    assert scores.where("score < 0 or score > 1").count() == 0
    auc = models.held_out_auc(scores, tables.read_scam_listings(spark, LARGEST))
    assert auc is not None and auc >= 0.75


def test_forecast_continues_after_the_last_month(spark):
    rows = jobs.monthly_tx_forecast(spark, LARGEST).orderBy("month_start").collect()
    assert len(rows) == 6
    assert rows[0].month_start == datetime.date(2019, 2, 1)
    assert [r.month_start.month for r in rows] == [2, 3, 4, 5, 6, 7]
    assert all(0 < r.lower <= r.forecast_tx_count <= r.upper for r in rows)
    assert rows[0].month == "02/2019"


def test_backtest_covers_the_held_out_months(spark):
    rows = jobs.monthly_tx_forecast_backtest(spark, LARGEST).orderBy("month").collect()
    assert sorted(r.month for r in rows) == ["01/2019", "11/2018", "12/2018"]
    assert all(r.actual > 0 and r.forecast_tx_count > 0 and r.abs_pct_error >= 0 for r in rows)
    last = tables.read_transactions(spark, LARGEST).where(
        "date_trunc('month', timestamp_seconds(block_timestamp)) = timestamp'2018-10-01'").count()
    repeated = sum(abs(last - r.actual) / r.actual for r in rows)
    assert sum(r.abs_pct_error for r in rows) < repeated

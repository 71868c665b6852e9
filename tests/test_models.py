"""Forecast and anomaly scores equal plain re-computations of their definitions."""

from __future__ import annotations

import statistics
from collections import defaultdict

import numpy as np
import pytest

from ledgerflow import jobs
from ledgerflow.plans.rebuild import from_root
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_forecast_is_the_least_squares_trend(spark, folder):
    root = data_dir(folder)
    monthly = [r for r in from_root(spark, root).monthly_revenue.collect() if r.revenue_month is not None]
    x = np.array([r.revenue_month.year * 12 + r.revenue_month.month for r in monthly], dtype=float)
    got = jobs.monthly_revenue_forecast(spark, root).first()
    nxt = x.max() + 1
    assert got.history_months == len(monthly)
    assert (got.forecast_month.year * 12 + got.forecast_month.month) == nxt
    for column, attr in (("settled_volume_usd", "settled_volume_usd_forecast"), ("revenue_usd", "revenue_usd_forecast")):
        y = np.array([float(getattr(r, column)) for r in monthly])
        expected = np.polyval(np.polyfit(x, y, 1), nxt) if len(monthly) > 1 else y[0]
        assert float(getattr(got, attr)) == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("folder", FOLDERS)
def test_anomaly_scores_use_only_earlier_days(spark, folder):
    root = data_dir(folder)
    days = defaultdict(list)
    for r in from_root(spark, root).daily_customer_spend.collect():
        if r.transaction_date is not None:
            days[r.customer_id].append((r.transaction_date, float(r.total_spend_usd)))
    got = {(r.customer_id, r.transaction_date): r for r in jobs.spend_anomaly_scores(spark, root).collect()}
    assert len(got) == sum(len(v) for v in days.values())
    for customer, series in days.items():
        series.sort()
        for i, (day, spend) in enumerate(series):
            row = got[(customer, day)]
            history = [s for _, s in series[:i]]
            assert row.history_days == len(history)
            if len(history) >= 3 and statistics.stdev(history) > 0:
                z = (spend - statistics.mean(history)) / statistics.stdev(history)
                assert row.z_score == pytest.approx(z, rel=1e-6, abs=1e-9)
                assert row.is_anomaly == (abs(z) >= 3)
            else:
                assert row.z_score is None


def test_spike_after_a_constant_history(spark):
    import datetime as dt
    from decimal import Decimal

    from ledgerflow.operators.analytics import spend_anomaly_scores

    spends = [Decimal("20.00")] * 6 + [Decimal("20.50"), Decimal("7000.00")]
    daily = spark.createDataFrame([("K1", dt.date(2026, 3, 1 + at), spend) for at, spend in enumerate(spends)], "customer_id string, transaction_date date, total_spend_usd decimal(18,2)")
    flagged = {r.transaction_date.day for r in spend_anomaly_scores(daily).where("is_anomaly").collect()}
    assert flagged == {8}

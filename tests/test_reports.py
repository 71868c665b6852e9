"""Reports come in their stated order, churn follows its definition, and hot accounts are split."""

from __future__ import annotations

import datetime as dt

from ledgerflow.operators import gold
from ledgerflow.operators.analytics import customer_churn_monthly
from ledgerflow.plans.rebuild import Layers, read_feeds
from tests.conftest import data_dir

MARCH, APRIL = dt.date(2025, 3, 9), dt.date(2025, 4, 2)


def test_spend_report_order(spark):
    rows = [(None, 5.0), (MARCH, None), (MARCH, 2.0), (APRIL, 1.0), (MARCH, 7.0)]
    daily = spark.createDataFrame(rows, "transaction_date date, total_spend_usd double").repartition(4)
    assert [tuple(r) for r in gold.spend_report(daily).collect()] == [(APRIL, 1.0), (MARCH, 7.0), (MARCH, 2.0), (MARCH, None), (None, 5.0)]


def test_revenue_report_order(spark):
    monthly = spark.createDataFrame([(MARCH,), (None,), (APRIL,)], "revenue_month date").repartition(3)
    assert [r.revenue_month for r in gold.revenue_report(monthly).collect()] == [APRIL, MARCH, None]


def test_signal_report_order(spark):
    rows = [(None, "K1", "B"), (MARCH, None, "A"), (MARCH, "K2", "A"), (MARCH, "K1", "B"), (MARCH, "K1", "A"), (APRIL, "K9", None)]
    signals = spark.createDataFrame(rows, "signal_date date, customer_id string, signal_type string").repartition(4)
    wanted = [(APRIL, "K9", None), (MARCH, "K1", "A"), (MARCH, "K1", "B"), (MARCH, "K2", "A"), (MARCH, None, "A"), (None, "K1", "B")]
    assert [tuple(r) for r in gold.signal_report(signals).collect()] == wanted


def test_churn(spark):
    # K1 stays a month, leaves and returns; K2 leaves at once; nobody is active in May.
    days = {"K1": ["2025-02-03", "2025-02-20", "2025-03-01", "2025-06-30"], "K2": ["2025-02-28"], "K3": ["2025-04-15"], None: ["2025-03-02"]}
    rows = [(customer, dt.date.fromisoformat(day)) for customer, own in days.items() for day in own] + [("K4", None)]
    fact = spark.createDataFrame(rows, "customer_id string, transaction_date date")
    got = sorted((r.month.month, r.previous_customers, r.churned_customers, r.churn_rate) for r in customer_churn_monthly(fact).collect())
    assert got == [(3, 2, 1, 0.5), (4, 1, 1, 1.0), (5, 1, 1, 1.0)]
    assert customer_churn_monthly(fact.where("false")).count() == 0


def test_hot_account_is_split(spark):
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    }
    before = {key: spark.conf.get(key, None) for key in low}
    for key, value in low.items():
        spark.conf.set(key, value)
    try:
        classified = Layers(read_feeds(spark, data_dir("sf0.01"))).classified
        classified.collect()
        assert "skew=true" in classified._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

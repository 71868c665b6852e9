"""Periods, as-of joins and neighbouring charges match their DuckDB statements and keep their laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.operators import history
from ledgerflow.operators.signals import multi_channel_flag
from ledgerflow.sql import HISTORY_SQL
from tests.conftest import data_dir, duck
from tests.rowcompare import assert_same, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(HISTORY_SQL))
def test_matches_duckdb_statement(spark, folder, name):
    got = getattr(jobs, name)(spark, data_dir(folder))
    assert_same(spark_rows(got), duck_rows(duck(data_dir(folder)), HISTORY_SQL[name]))


def test_periods_merge_equal_neighbours(spark):
    day = dt.datetime(2026, 5, 1)
    rows = [("a", day + dt.timedelta(days=k), value) for k, value in enumerate(["x", "x", None, None, "x", "y"])]
    rows += [("b", None, "z"), ("c", None, "z"), ("c", day, "w")]
    found = history.periods(spark.createDataFrame(rows, "k string, at timestamp, v string"), "k", "at", ["v"])
    got = {(r.k, r.v, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.collect()}
    assert got == {("a", "x", 1, 3), ("a", None, 3, 5), ("a", "x", 5, 6), ("a", "y", 6, None), ("b", "z", None, None), ("c", "w", 1, None)}


def test_current_periods_carry_the_current_attributes(spark):
    root = data_dir("sf0.001")
    columns = ["customer_id", *history.CUSTOMER_ATTRIBUTES]
    current = jobs.customer_history(spark, root).where("is_current").select(*columns)
    assert_same(spark_rows(current), spark_rows(jobs.silver_customers(spark, root).select(*columns)))


def test_charges_across_midnight(spark):
    # Made-up charges of one account: a chain over midnight, a gap of exactly a day, one of a second more.
    start = dt.datetime(2026, 5, 1, 23, 59, 59)
    after = {"p1": 0, "p2": 1, "p3": 1, "p4": 86_401, "p5": 172_802}
    rows = [(k, "c", "a", start + dt.timedelta(seconds=s), Decimal("5.00"), "USD", Decimal("5.00"), "SETTLED", "PURCHASE") for k, s in after.items()]
    schema = "transaction_id string, customer_id string, account_id string, transaction_timestamp timestamp, amount decimal(18,2), currency string, amount_usd decimal(18,2), status string, transaction_type string"
    found = history.repeated_charges(spark.createDataFrame(rows, schema))
    assert {(r.transaction_id, r.previous_transaction_id, r.seconds_apart) for r in found.collect()} == {("p2", "p1", 1), ("p3", "p2", 0), ("p4", "p3", 86_400)}


@pytest.fixture
def small_partitions(spark):
    """Joins are shuffled, and partitions over 20 kB count as skewed."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    settings |= dict.fromkeys(["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"], "20k")
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def plan_after_running(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_busy_account_is_split(spark, small_partitions):
    rows = spark.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 3 > 0, "busy").otherwise(F.concat(F.lit("a"), "id")).alias("account_id"), F.timestamp_seconds("id").alias("at"), F.uuid().alias("text"))
    states = spark.createDataFrame([("busy", "OPEN", 0, 30_000), ("busy", "SHUT", 30_000, None)], "account_id string, account_status string, a long, b long")
    states = states.select("account_id", "account_status", F.timestamp_seconds("a").alias("valid_from"), F.timestamp_seconds("b").alias("valid_to"))
    joined = history.with_state_at(rows, states, "account_id", "at")
    assert joined.where("account_status = 'OPEN'").count() == 20_000
    assert "skew=true" in plan_after_running(joined)


def test_busy_day_of_a_customer_is_split(spark, small_partitions):
    rows = spark.range(0, 60_000, 1, 8).select(
        F.uuid().alias("transaction_id"), F.when(F.col("id") % 3 > 0, "busy").otherwise(F.concat(F.lit("c"), "id")).alias("customer_id"),
        F.when(F.col("id") % 2 > 0, "APP").otherwise("CARD").alias("channel"), F.timestamp_seconds("id").alias("transaction_timestamp"),
    )
    flagged = multi_channel_flag(rows, 86_400)
    assert flagged.where("multi_channel").count() == 40_000
    assert "skew=true" in plan_after_running(flagged)

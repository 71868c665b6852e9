"""Unit cases of the expressions and rules on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import (
    after_clock,
    as_money,
    currency_supported,
    fee_usd,
    normalize_code,
    parse_instant,
    status_allowed,
    to_usd,
)
from ledgerflow.operators import classify as cl
from ledgerflow.operators import gold
from ledgerflow.policy import CUSTOMER_STATUSES


def one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


def test_normalize_code(spark):
    assert one(spark, normalize_code(F.col("x")), value="  chf ") == "CHF"
    assert one(spark, normalize_code(F.col("x")), value="\u00a0sek\t\u3000") == "SEK"
    assert one(spark, normalize_code(F.col("x")), value=None) == ""


@pytest.mark.parametrize("value,expected", [("gbp\t", True), ("xyz", False), (None, False)])
def test_currency_supported(spark, value, expected):
    assert one(spark, currency_supported(F.col("x")), value=value) is expected


def test_status_allowed(spark):
    statuses = [*CUSTOMER_STATUSES, "active", "", None]
    rows = spark.createDataFrame([(s,) for s in statuses], "x string").select(status_allowed(F.col("x"), CUSTOMER_STATUSES[1:]).alias("out")).collect()
    assert [r.out for r in rows] == [False, *[True] * (len(CUSTOMER_STATUSES) - 1), False, False, None]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-02-01T10:15:00Z", dt.datetime(2026, 2, 1, 10, 15)),
        ("2026-02-01T10:15:00.123456+00:00", dt.datetime(2026, 2, 1, 10, 15, 0, 123456)),
        ("2026/02/01 10:15", None),
        ("2026-02-01", None),
        (None, None),
    ],
)
def test_parse_instant(spark, text, expected):
    assert one(spark, parse_instant(F.col("x")), value=text) == expected


@pytest.mark.parametrize("text,expected", [("240.005", Decimal("240.01")), ("-0.005", Decimal("-0.01")), ("12,5", None), ("abc", None)])
def test_as_money_rounds_half_up(spark, text, expected):
    assert one(spark, as_money(F.col("x")), value=text) == expected


def test_to_usd_and_fee(spark):
    df = spark.createDataFrame(
        [(Decimal("50.00"), "GBP", Decimal("1.25")), (Decimal("77.77"), "USD", None), (Decimal("5.00"), "EUR", None)],
        "amount decimal(18,2), currency string, rate decimal(18,8)",
    )
    got = [r.usd for r in df.select(to_usd(F.col("amount"), F.col("currency"), F.col("rate")).alias("usd")).collect()]
    assert got == [Decimal("62.50"), Decimal("77.77"), None]
    fee = one(spark, fee_usd(F.lit("PURCHASE"), F.lit("SETTLED"), F.col("x")), "x decimal(18,2)", Decimal("250.50"))
    assert fee == Decimal("2.51")
    assert one(spark, fee_usd(F.lit("TRANSFER"), F.lit("SETTLED"), F.col("x")), "x decimal(18,2)", Decimal("250.50")) == Decimal("0.00")
    assert one(spark, fee_usd(F.lit("PURCHASE"), F.lit("SETTLED"), F.col("x")), "x decimal(18,2)", None) is None


@pytest.mark.parametrize("micros,expected", [(-1, False), (0, False), (1, True)])
def test_after_clock(spark, micros, expected):
    clock = dt.datetime(2031, 12, 31, 23, 59, 59, 999_999)
    assert one(spark, after_clock(F.col("x"), clock), "x timestamp", clock + dt.timedelta(microseconds=micros)) is expected


LATEST = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("transaction_timestamp", T.TimestampType()),
        T.StructField("record_updated_at", T.TimestampType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ingestion_batch_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("record_loaded_date", T.DateType()),
        T.StructField("raw_payload", T.StringType()),
    ]
)

DAY = dt.datetime(2026, 2, 1, 10, 0)
LATER = dt.datetime(2026, 2, 1, 11, 0)


def _tx(tid, account="A1", ts=DAY, upd=LATER, kind="PURCHASE", amount="10.00", currency="EUR", status="SETTLED"):
    amt = None if amount is None else Decimal(amount)
    return (tid, account, ts, upd, kind, "CARD", amt, currency, status, "b1", "f1", LATER, dt.date(2026, 2, 1), "{}")


def _classify(spark, rows, rate="1.10"):
    latest = spark.createDataFrame(rows, LATEST)
    accounts = spark.createDataFrame([("A1", "C1", "USD")], "account_id string, customer_id string, account_currency string")
    rates = spark.createDataFrame(
        [] if rate is None else [(dt.date(2026, 2, 1), "EUR", "USD", Decimal(rate))],
        "rate_date date, base_currency string, quote_currency string, exchange_rate decimal(18,8)",
    )
    return {r.transaction_id: r for r in cl.classify(latest, accounts, rates).collect()}


def test_reasons_in_priority_order(spark):
    # One row breaking all five rules, then repaired one rule at a time.
    future = dt.datetime(2026, 3, 1)
    rows = [
        _tx("all", account="A9", ts=future, amount="0.00", currency="BRL", status="VOID"),
        _tx("no_account_issue", ts=future, amount="0.00", currency="BRL", status="VOID"),
        _tx("status_ok", ts=future, amount="0.00", currency="BRL"),
        _tx("time_ok", amount="0.00", currency="BRL"),
        _tx("amount_ok", currency="BRL"),
        _tx("rate_ok"),
    ]
    got = {k: v.rejection_reason for k, v in _classify(spark, rows).items()}
    assert got == {
        "all": "INVALID_ACCOUNT",
        "no_account_issue": "INVALID_STATUS",
        "status_ok": "FUTURE_TIMESTAMP",
        "time_ok": "NON_POSITIVE_PURCHASE_AMOUNT",
        "amount_ok": "MISSING_FX_RATE",
        "rate_ok": None,
    }


def test_null_operands_do_not_fire(spark):
    rows = [
        _tx("null_status", status=None),
        _tx("null_amount", amount=None),
        _tx("null_currency", currency=None),
        _tx("usd_null_time", ts=None, currency="USD"),
        _tx("eur_null_time", ts=None),
        _tx("equal_time", ts=LATER, currency="USD"),
        _tx("tiny_purchase", amount="0.004", currency="USD"),
        _tx("padded_currency", currency=" USD "),
    ]
    got = _classify(spark, rows)
    assert got["null_status"].rejection_reason is None and got["null_status"].amount_usd == Decimal("11.00")
    assert got["null_amount"].rejection_reason is None and got["null_amount"].amount_usd is None
    assert got["null_currency"].rejection_reason is None and got["null_currency"].amount_usd is None
    assert got["null_currency"].is_international is False
    assert got["usd_null_time"].rejection_reason is None and got["usd_null_time"].transaction_date is None
    assert got["eur_null_time"].rejection_reason == "MISSING_FX_RATE"
    assert got["equal_time"].rejection_reason is None
    assert got["tiny_purchase"].rejection_reason == "NON_POSITIVE_PURCHASE_AMOUNT"
    assert got["padded_currency"].rejection_reason == "MISSING_FX_RATE"


def test_outputs_partition_the_latest_versions(spark):
    rows = [_tx("a"), _tx("b", status="VOID"), _tx("c", amount=None), _tx("d", account="A9")]
    latest = spark.createDataFrame(rows, LATEST)
    accounts = spark.createDataFrame([("A1", "C1", "USD")], "account_id string, customer_id string, account_currency string")
    rates = spark.createDataFrame(
        [(dt.date(2026, 2, 1), "EUR", "USD", Decimal("1.1"))],
        "rate_date date, base_currency string, quote_currency string, exchange_rate decimal(18,8)",
    )
    classified = cl.classify(latest, accounts, rates)
    def ids(df):
        return {r.transaction_id for r in df.collect()}

    acc, rej, una = ids(cl.accepted(classified)), ids(cl.rejected(classified)), ids(cl.unaccounted(classified))
    assert acc == {"a"} and rej == {"b", "d"} and una == {"c"}


def test_average_rounds_exact_mean(spark):
    fact = spark.createDataFrame(
        [(dt.date(2026, 2, 1), "C1", Decimal("1.00"), "SETTLED", False), (dt.date(2026, 2, 1), "C1", Decimal("1.01"), "SETTLED", None)],
        "transaction_date date, customer_id string, amount_usd decimal(18,2), status string, is_international boolean",
    )
    row = gold.daily_customer_spend(fact).first()
    assert row.average_transaction_usd == Decimal("1.01") and row.international_spend_usd == Decimal("0.00")


def test_revenue_sums_rounded_fees(spark):
    rows = [("t1", Decimal("0.50")), ("t2", Decimal("0.50"))]
    accepted = spark.createDataFrame(
        [(t, dt.date(2026, 2, 1), "PURCHASE", "SETTLED", usd) for t, usd in rows],
        "transaction_id string, transaction_date date, transaction_type string, status string, amount_usd decimal(18,2)",
    )
    fact = accepted.withColumn("fee_amount_usd", fee_usd(F.col("transaction_type"), F.col("status"), F.col("amount_usd")))
    assert gold.monthly_revenue(fact).first().revenue_usd == Decimal("0.02")

"""Three daily loads, made up so that each transaction proves one thing about running loads in turn.

``EXPECTED`` says what; all purchases are alike but for what their case needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.feeds import ACCOUNTS, CUSTOMERS, FX_RATES, TRANSACTIONS, Feed

FIRST, SECOND, THIRD = LOADS = ("batch_20260601", "batch_20260602", "batch_20260603")
NOON = "2026-05-30T12:00:00Z"

PURCHASE = {
    "account_id": "dollars", "transaction_timestamp": NOON, "updated_at": "2026-05-30T12:00:05Z", "transaction_type": "PURCHASE",
    "channel": "CARD", "amount": "40.00", "currency": "USD", "status": "SETTLED",
}
CASES = [
    (FIRST, "plain", {}),
    (FIRST, "late_account", {"account_id": "reais", "currency": "BRL", "amount": "10.00"}),
    (FIRST, "corrected_rate", {"currency": "BRL", "amount": "100.00"}),
    (FIRST, "stale_replay", {"updated_at": "2026-05-31T09:00:00Z", "amount": "60.00"}),
    (THIRD, "stale_replay", {"amount": "50.00"}),
    (FIRST, "refused_later", {"amount": "70.00"}),
    (SECOND, "refused_later", {"updated_at": "2026-05-31T10:00:00Z", "amount": "-70.00"}),
    (SECOND, "other_channel", {"transaction_timestamp": "2026-05-31T11:00:00Z", "updated_at": "2026-05-31T11:00:05Z", "channel": "APP", "amount": "250.00"}),
    (THIRD, "before_its_time", {"transaction_timestamp": "2026-07-01T00:00:00Z"}),
    (THIRD, "no_rate", {"currency": "GBP"}),
]
# Case: USD amount stored by loads in turn, by a full rebuild, and the reason in the quarantine.
EXPECTED = {
    "plain": ("40.00", "40.00", None),
    "late_account": ("2.50", "2.50", None),
    "corrected_rate": ("20.00", "25.00", None),
    "stale_replay": ("60.00", "60.00", None),
    "refused_later": ("70.00", None, "NON_POSITIVE_PURCHASE_AMOUNT"),
    "other_channel": ("250.00", "250.00", None),
    "before_its_time": (None, None, "FUTURE_TIMESTAMP"),
    "no_rate": (None, None, "MISSING_FX_RATE"),
}


def _lines(spark: SparkSession, feed: Feed, lines: list[tuple[str, dict]]) -> DataFrame:
    rows = []
    for load, fields in lines:
        at = dt.datetime.strptime(load[-8:], "%Y%m%d").replace(hour=3)
        rows.append((*(fields.get(name) for name in feed.fields), load, f"landing/{feed.name}/{load}.jsonl", at))
    return spark.createDataFrame(rows, feed.landed_schema)


def landed(spark: SparkSession) -> dict[str, DataFrame]:
    """The landed lines of each feed."""
    owners = [(FIRST, "one", "2026-05-01T00:00:00Z"), (SECOND, "two", "2026-06-01T00:00:00Z")]
    wallets = [(FIRST, "dollars", "one", "USD", "2026-05-01T00:00:00Z"), (SECOND, "reais", "two", "BRL", "2026-06-01T00:00:00Z")]
    rates = [(FIRST, "0.20"), (SECOND, "0.25")]
    return {
        "customers": _lines(spark, CUSTOMERS, [(load, {"customer_id": who, "updated_at": at, "customer_status": "ACTIVE"}) for load, who, at in owners]),
        "accounts": _lines(spark, ACCOUNTS, [(load, {"account_id": a, "customer_id": who, "account_currency": money, "updated_at": at}) for load, a, who, money, at in wallets]),
        "fx_rates": _lines(spark, FX_RATES, [(load, {"rate_date": NOON[:10], "base_currency": "BRL", "quote_currency": "USD", "exchange_rate": rate}) for load, rate in rates]),
        "transactions": _lines(spark, TRANSACTIONS, [(load, PURCHASE | {"transaction_id": case} | changes) for load, case, changes in CASES]),
    }

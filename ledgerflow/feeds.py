"""The four wallet feeds: declared fields, record keys and lineage columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Lineage columns every landed line carries.
LINEAGE_FIELDS = ("batch_id", "source_file", "ingested_at")


@dataclass(frozen=True)
class Feed:
    """One landed feed.

    ``fields`` are the declared JSON fields, in payload order; every one is
    kept as text in bronze so no digit of an amount or rate is lost.
    ``table`` is the name of the landed-lines table, ``key`` the record key.
    """

    name: str
    table: str
    fields: tuple[str, ...]
    key: tuple[str, ...]

    @property
    def schema(self) -> T.StructType:
        """Declared schema of the JSON lines (all text)."""
        return T.StructType([T.StructField(f, T.StringType(), True) for f in self.fields])

    @property
    def landed_schema(self) -> T.StructType:
        """Declared schema of landed lines plus their load lineage."""
        return T.StructType(
            list(self.schema.fields)
            + [
                T.StructField("batch_id", T.StringType(), True),
                T.StructField("source_file", T.StringType(), True),
                T.StructField("ingested_at", T.TimestampType(), True),
            ]
        )


CUSTOMERS = Feed(
    name="customers",
    table="wallet_customers",
    fields=("customer_id", "full_name", "email", "country_code", "created_at", "updated_at", "customer_status"),
    key=("customer_id",),
)

ACCOUNTS = Feed(
    name="accounts",
    table="wallet_accounts",
    fields=("account_id", "customer_id", "account_type", "account_currency", "opened_at", "updated_at", "account_status"),
    key=("account_id",),
)

FX_RATES = Feed(
    name="fx_rates",
    table="fx_rate_feed",
    fields=("rate_date", "base_currency", "quote_currency", "exchange_rate"),
    key=("rate_date", "base_currency", "quote_currency"),
)

TRANSACTIONS = Feed(
    name="transactions",
    table="wallet_transactions",
    fields=(
        "transaction_id",
        "account_id",
        "transaction_timestamp",
        "updated_at",
        "transaction_type",
        "channel",
        "amount",
        "currency",
        "status",
    ),
    key=("transaction_id",),
)

FEEDS = {f.name: f for f in (CUSTOMERS, ACCOUNTS, FX_RATES, TRANSACTIONS)}

"""Enrichment and validation of the latest transaction versions.

``classify`` runs once and its result feeds the accepted table, the
quarantine and the unaccounted rows, which partition the latest versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import (
    after_record_time,
    amount_positive,
    as_rate,
    cross_currency,
    normalize_code,
    status_allowed,
    to_quote,
    to_usd,
    utc_date,
)
from ledgerflow.operators.conform import LINE_KEY, transaction_columns
from ledgerflow.policy import (
    DEFAULT_POLICY,
    FUTURE_TIMESTAMP,
    INVALID_ACCOUNT,
    INVALID_STATUS,
    MISSING_FX_RATE,
    NON_POSITIVE_PURCHASE_AMOUNT,
    Policy,
)

# At most so many accounts, of about 100 bytes each, are broadcast.
BROADCAST_ACCOUNTS = 1_000_000

CLASSIFIED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "account_currency",
    "transaction_date",
    "exchange_rate",
    "amount_usd",
    "is_international",
    "rejection_reason",
)

ACCEPTED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "account_id",
    "transaction_date",
    "transaction_timestamp",
    "record_updated_at",
    "transaction_type",
    "channel",
    "amount",
    "currency",
    "exchange_rate",
    "amount_usd",
    "status",
    "is_international",
    "ingestion_batch_id",
    "source_file",
    "ingested_at",
    "record_loaded_date",
    "raw_payload",
)

REJECTED_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_timestamp",
    "record_updated_at",
    "transaction_type",
    "channel",
    "amount",
    "currency",
    "status",
    "ingestion_batch_id",
    "source_file",
    "ingested_at",
    "record_loaded_date",
    "rejection_reason",
    "raw_payload",
)

UNACCOUNTED_COLUMNS = ("transaction_id", "account_id", "amount", "currency", "exchange_rate", "status", "source_file")


def with_account(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left equi-join on the exact account_id for the owner and account currency.

    Pass ``accounts`` as a stored table: Spark then knows its size, broadcasts
    it while it is small, and beyond that shuffles both sides for this join
    alone, which lets AQE split the partition of a hot account.
    """
    dim = accounts.select("account_id", "customer_id", "account_currency")
    return tx.join(dim, on="account_id", how="left")


def usd_rates(rates: DataFrame, quote: str = "USD") -> DataFrame:
    """Rates into ``quote`` keyed by (rate_date, base_currency)."""
    return rates.where(F.col("quote_currency") == quote).select(
        F.col("rate_date").alias("__rate_date"),
        F.col("base_currency").alias("__base_currency"),
        F.col("exchange_rate"),
    )


def with_usd_rate(tx: DataFrame, rates: DataFrame, quote: str = "USD") -> DataFrame:
    """Left join of the exact-date rate from the transaction currency into ``quote``.

    Rates grow with calendar days and currency pairs, not with transactions;
    Spark broadcasts them as long as they are below its size threshold.
    """
    dim = usd_rates(rates, quote)
    cond = (F.col("transaction_date") == F.col("__rate_date")) & (F.col("currency") == F.col("__base_currency"))
    return tx.join(dim, on=cond, how="left").drop("__rate_date", "__base_currency")


def rejection_reason(policy: Policy = DEFAULT_POLICY) -> Column:
    """First failing rule, else NULL; a rule whose operands are NULL does not fire."""
    return (
        F.when(F.col("customer_id").isNull(), F.lit(INVALID_ACCOUNT))
        .when(~status_allowed(F.col("status"), policy.allowed_statuses), F.lit(INVALID_STATUS))
        .when(
            after_record_time(F.col("transaction_timestamp"), F.col("record_updated_at"), F.col("ingested_at")),
            F.lit(FUTURE_TIMESTAMP),
        )
        .when((F.col("transaction_type") == "PURCHASE") & ~amount_positive(F.col("amount")), F.lit(NON_POSITIVE_PURCHASE_AMOUNT))
        .when(
            (F.col("currency") != policy.reporting_currency) & F.col("exchange_rate").isNull(),
            F.lit(MISSING_FX_RATE),
        )
    )


def classify(latest: DataFrame, accounts: DataFrame, rates: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Latest versions with account, date, USD rate and amount, and their first failing rule.

    Keeps every column of ``latest`` and adds customer_id, account_currency,
    transaction_date, exchange_rate, amount_usd, is_international and
    rejection_reason.
    """
    return judge(with_account(latest, accounts), rates, policy)


def classify_lines(lines: DataFrame, accounts: DataFrame, rates: DataFrame, policy: Policy = DEFAULT_POLICY, broadcast: int = BROADCAST_ACCOUNTS) -> DataFrame:
    """``classify`` for the lines of ``conform.latest_transaction_lines``, which are conformed on the way.

    Pass ``accounts`` as a stored table.  More than ``broadcast`` of them are
    joined with the lines' keys alone, so that lines are not shuffled again and
    a hot account's partition holds only keys.
    """
    dim = accounts.select(F.col("account_id").alias("__account_id"), "customer_id", "account_currency")
    if accounts.count() <= broadcast:
        owned = lines.join(F.broadcast(dim), "__account_id", "left")
    else:
        owners = lines.select(*LINE_KEY, "__account_id").join(dim, "__account_id").drop("__account_id")
        owned = lines.join(owners, list(LINE_KEY), "left")
    return judge(owned.select(*transaction_columns(), "customer_id", "account_currency"), rates, policy)


def judge(owned: DataFrame, rates: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Date, USD rate and amount, and first failing rule of transactions that have their account's columns."""
    tx = owned.withColumn("transaction_date", utc_date(F.col("transaction_timestamp")))
    tx = with_usd_rate(tx, rates, policy.reporting_currency)
    return tx.withColumns(
        {
            "amount_usd": to_usd(F.col("amount"), F.col("currency"), F.col("exchange_rate"), policy.reporting_currency),
            "is_international": cross_currency(F.col("currency"), F.col("account_currency")),
        }
    ).withColumn("rejection_reason", rejection_reason(policy))


def accepted(classified: DataFrame) -> DataFrame:
    """Rows that pass every rule and have a USD amount."""
    return classified.where(F.col("rejection_reason").isNull() & F.col("amount_usd").isNotNull()).select(
        *ACCEPTED_COLUMNS
    )


def rejected(classified: DataFrame) -> DataFrame:
    """Rows that break a rule, with the reason, lineage and payload."""
    return classified.where(F.col("rejection_reason").isNotNull()).select(*REJECTED_COLUMNS)


def unaccounted(classified: DataFrame) -> DataFrame:
    """Rows no rule rejects but that yield no USD amount (e.g. NULL amount or currency)."""
    return classified.where(F.col("rejection_reason").isNull() & F.col("amount_usd").isNull()).select(
        *UNACCOUNTED_COLUMNS
    )


def with_rate(df: DataFrame, rates: DataFrame, currency: str = "currency", date: str = "transaction_date", quote: str = "USD") -> DataFrame:
    """Exact-date rate into ``quote`` on normalised codes; the same currency gives 1.

    Adds ``currency_code`` (trimmed, upper-cased, NULL as '') and
    ``exchange_rate`` (NULL when no rate of that date exists).
    """
    code = normalize_code(F.col(currency))
    dim = usd_rates(rates, quote)
    out = df.withColumn("currency_code", code)
    cond = (F.col(date) == F.col("__rate_date")) & (F.col("currency_code") == F.col("__base_currency"))
    out = out.join(dim, on=cond, how="left").drop("__rate_date", "__base_currency")
    one = as_rate(F.lit("1"))
    return out.withColumn(
        "exchange_rate", F.when(F.col("currency_code") == quote, one).otherwise(F.col("exchange_rate"))
    )


def in_quote(df: DataFrame, amount: str = "amount") -> Column:
    """Amount converted at the row's ``exchange_rate``, half up to cents."""
    return to_quote(F.col(amount), F.col("exchange_rate"))

"""Silver conforming: parse, fold case and pick the current version.

Each function takes bronze rows of one feed (text fields plus lineage and
payload) and returns one conformed row per key.  The ``*_rows`` variants
conform without choosing a version, for jobs that rank versions their own
way (incremental replays, audits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.feeds import ACCOUNTS, CUSTOMERS, FX_RATES, TRANSACTIONS
from ledgerflow.functions import as_money, as_rate, fold_lower, fold_upper, parse_date, parse_instant
from ledgerflow.operators.versions import latest_per_key, rate_version_order, version_order

LINEAGE_OUT = ("ingestion_batch_id", "source_file", "ingested_at", "record_loaded_date", "raw_payload")

CUSTOMER_COLUMNS = (
    "customer_id",
    "full_name",
    "email",
    "country_code",
    "created_at",
    "updated_at",
    "customer_status",
    *LINEAGE_OUT,
)
ACCOUNT_COLUMNS = (
    "account_id",
    "customer_id",
    "account_type",
    "account_currency",
    "opened_at",
    "updated_at",
    "account_status",
    *LINEAGE_OUT,
)
RATE_COLUMNS = ("rate_date", "base_currency", "quote_currency", "exchange_rate", *LINEAGE_OUT)
TRANSACTION_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_timestamp",
    "record_updated_at",
    "transaction_type",
    "channel",
    "amount",
    "currency",
    "status",
    *LINEAGE_OUT,
)
LINE_KEY = ("__id", "__no_id")
# What many lines have in common comes first, and values of varying length come last:
# rows next to each other in a shuffle file then differ in one place and compress best.
LINE_LAYOUT = (
    "__no_id",
    "__transaction_type",
    "__channel",
    "__currency",
    "__status",
    "batch_id",
    "source_file",
    "ingested_at",
    "__id",
    "__account_id",
    "__transaction_timestamp",
    "__updated_at",
    "__amount",
)


def _lineage() -> list:
    # The payload and load date are derived from the raw fields and ingest
    # time, so they are computed after a version is chosen, not before.
    return [
        F.col("batch_id").alias("ingestion_batch_id"),
        F.col("source_file"),
        F.col("ingested_at"),
        F.to_date(F.col("ingested_at")).alias("record_loaded_date"),
    ]


def _raw(fields: tuple[str, ...]) -> list:
    return [F.col(f).alias(f"__{f}") for f in fields]


def _ranked_input(bronze: DataFrame, fields: tuple[str, ...], **parsed) -> DataFrame:
    """Raw fields as ``__<field>``, lineage, and the parsed columns the ranking needs."""
    return bronze.select(
        *_raw(fields), F.col("batch_id"), F.col("source_file"), F.col("ingested_at"), *[c.alias(n) for n, c in parsed.items()]
    )


def customer_columns() -> list:
    return [
        F.col("__customer_id").alias("customer_id"),
        F.col("__full_name").alias("full_name"),
        fold_lower(F.col("__email")).alias("email"),
        fold_upper(F.col("__country_code")).alias("country_code"),
        parse_instant(F.col("__created_at")).alias("created_at"),
        F.col("updated_at"),
        fold_upper(F.col("__customer_status")).alias("customer_status"),
        *_lineage(),
        payload_of(CUSTOMERS.fields).alias("raw_payload"),
    ]


def account_columns() -> list:
    return [
        F.col("__account_id").alias("account_id"),
        F.col("__customer_id").alias("customer_id"),
        fold_upper(F.col("__account_type")).alias("account_type"),
        fold_upper(F.col("__account_currency")).alias("account_currency"),
        parse_instant(F.col("__opened_at")).alias("opened_at"),
        F.col("updated_at"),
        fold_upper(F.col("__account_status")).alias("account_status"),
        *_lineage(),
        payload_of(ACCOUNTS.fields).alias("raw_payload"),
    ]


def rate_columns() -> list:
    return [
        F.col("rate_date"),
        F.col("base_currency"),
        F.col("quote_currency"),
        as_rate(F.col("__exchange_rate")).alias("exchange_rate"),
        *_lineage(),
        payload_of(FX_RATES.fields).alias("raw_payload"),
    ]


def transaction_columns() -> list:
    return [
        F.col("__transaction_id").alias("transaction_id"),
        F.col("__account_id").alias("account_id"),
        parse_instant(F.col("__transaction_timestamp")).alias("transaction_timestamp"),
        F.col("record_updated_at"),
        fold_upper(F.col("__transaction_type")).alias("transaction_type"),
        fold_upper(F.col("__channel")).alias("channel"),
        as_money(F.col("__amount")).alias("amount"),
        fold_upper(F.col("__currency")).alias("currency"),
        fold_upper(F.col("__status")).alias("status"),
        *_lineage(),
        payload_of(TRANSACTIONS.fields).alias("raw_payload"),
    ]


def payload_of(fields: tuple[str, ...]):
    """The bronze JSON payload rebuilt from the raw ``__<field>`` columns."""
    return F.to_json(F.struct(*[F.col(f"__{f}").alias(f) for f in fields]))


def customer_input(bronze: DataFrame) -> DataFrame:
    return _ranked_input(bronze, CUSTOMERS.fields, updated_at=parse_instant(F.col("updated_at")))


def account_input(bronze: DataFrame) -> DataFrame:
    return _ranked_input(bronze, ACCOUNTS.fields, updated_at=parse_instant(F.col("updated_at")))


def rate_input(bronze: DataFrame) -> DataFrame:
    return _ranked_input(
        bronze,
        FX_RATES.fields,
        rate_date=parse_date(F.col("rate_date")),
        base_currency=fold_upper(F.col("base_currency")),
        quote_currency=fold_upper(F.col("quote_currency")),
    )


def transaction_input(bronze: DataFrame) -> DataFrame:
    return _ranked_input(bronze, TRANSACTIONS.fields, record_updated_at=parse_instant(F.col("updated_at")))


def rate_rows(bronze: DataFrame) -> DataFrame:
    """Conformed rate lines with the raw rate text kept as ``__exchange_rate``."""
    return rate_input(bronze).select(*rate_columns(), F.col("__exchange_rate"))


def transaction_rows(bronze: DataFrame) -> DataFrame:
    """Conformed transaction versions with the raw fields kept as ``__*``."""
    return transaction_input(bronze).select(*transaction_columns(), *_raw_kept(TRANSACTIONS.fields))


def _raw_kept(fields: tuple[str, ...]) -> list:
    return [F.col(f"__{f}") for f in fields]


def customer_order() -> list:
    return version_order(F.col("updated_at"), [f"__{f}" for f in CUSTOMERS.fields])


def account_order() -> list:
    return version_order(F.col("updated_at"), [f"__{f}" for f in ACCOUNTS.fields])


def transaction_order() -> list:
    return version_order(F.col("record_updated_at"), [f"__{f}" for f in TRANSACTIONS.fields])


def rate_order() -> list:
    return rate_version_order("__exchange_rate")


def conform_customers(bronze: DataFrame) -> DataFrame:
    """Current conformed row per customer_id.

    The version is chosen on the raw lines (only the ranking columns are
    parsed first), and the remaining parsing, case folding and the payload
    are computed for the chosen rows only.
    """
    picked = latest_per_key(customer_input(bronze), ["__customer_id"], customer_order())
    return picked.select(*customer_columns())


def conform_accounts(bronze: DataFrame) -> DataFrame:
    """Current conformed row per account_id; accounts of unknown customers are kept."""
    picked = latest_per_key(account_input(bronze), ["__account_id"], account_order())
    return picked.select(*account_columns())


def conform_fx_rates(bronze: DataFrame) -> DataFrame:
    """One current rate per (date, base, quote); zero and negative rates are kept."""
    picked = latest_per_key(rate_input(bronze), list(FX_RATES.key), rate_order())
    return picked.select(*rate_columns())


def latest_transaction_lines(bronze: DataFrame) -> DataFrame:
    """The line of each transaction's latest version, with its raw feed text as ``__<field>``, not conformed yet.

    ``LINE_KEY`` is never null and tells the lines apart, also the one without
    an id.  All columns take part in the ranking, so whatever a plan reads of
    these lines, it reads them from the same shuffle.  Only feed text is
    shuffled; update times are parsed after it.
    """
    key = {"__id": F.coalesce("__transaction_id", F.lit("")), "__no_id": F.isnull("__transaction_id")}
    lines = _ranked_input(bronze, TRANSACTIONS.fields).withColumns(key).select(*LINE_LAYOUT).repartition(*LINE_KEY)
    lines = lines.withColumn("record_updated_at", parse_instant(F.col("__updated_at")))
    order = version_order(F.col("record_updated_at"), [*(f"__{f}" for f in TRANSACTIONS.fields if f not in TRANSACTIONS.key), "batch_id"])
    return latest_per_key(lines, LINE_KEY, order).withColumn("__transaction_id", F.when(~F.col("__no_id"), F.col("__id")))


def latest_transactions(bronze: DataFrame) -> DataFrame:
    """Latest conformed version of each transaction, before any validation."""
    picked = latest_per_key(transaction_input(bronze), ["__transaction_id"], transaction_order())
    return picked.select(*transaction_columns())


def latest_transaction_rows(bronze: DataFrame) -> DataFrame:
    """Latest version of each transaction, keeping the raw feed text as ``__<field>``."""
    picked = latest_per_key(transaction_input(bronze), ["__transaction_id"], transaction_order())
    return picked.select(*transaction_columns(), *_raw_kept(TRANSACTIONS.fields))

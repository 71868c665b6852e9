"""DuckDB statements for the full rebuild of silver and gold."""

from __future__ import annotations

_INSTANT = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$'"


def _instant(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {_INSTANT}) THEN try_cast({col} AS TIMESTAMPTZ) END"


def _payload(fields: list[str]) -> str:
    parts = ", ".join(f"CASE WHEN {f} IS NOT NULL THEN '\"{f}\":' || to_json({f}) END" for f in fields)
    return f"'{{' || concat_ws(',', {parts}) || '}}'"


_CUSTOMER_FIELDS = ["customer_id", "full_name", "email", "country_code", "created_at", "updated_at", "customer_status"]
_ACCOUNT_FIELDS = ["account_id", "customer_id", "account_type", "account_currency", "opened_at", "updated_at", "account_status"]
_RATE_FIELDS = ["rate_date", "base_currency", "quote_currency", "exchange_rate"]
_TX_FIELDS = [
    "transaction_id",
    "account_id",
    "transaction_timestamp",
    "updated_at",
    "transaction_type",
    "channel",
    "amount",
    "currency",
    "status",
]


def _ties(fields: list[str]) -> str:
    return ", ".join(f"{f} DESC NULLS LAST" for f in fields)


_LINEAGE = "batch_id AS ingestion_batch_id, source_file, ingested_at, CAST(ingested_at AS DATE) AS record_loaded_date"

# Common table expressions shared by every statement below.
CTES = f"""
WITH
sc AS (
  SELECT customer_id, full_name, lower(email) AS email, upper(country_code) AS country_code,
         {_instant('created_at')} AS created_at, {_instant('updated_at')} AS updated_at,
         upper(customer_status) AS customer_status, {_LINEAGE}, {_payload(_CUSTOMER_FIELDS)} AS raw_payload
  FROM wallet_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {_instant('updated_at')} DESC NULLS LAST,
          ingested_at DESC, source_file DESC, {_ties(_CUSTOMER_FIELDS)}) = 1
),
sa AS (
  SELECT account_id, customer_id, upper(account_type) AS account_type, upper(account_currency) AS account_currency,
         {_instant('opened_at')} AS opened_at, {_instant('updated_at')} AS updated_at,
         upper(account_status) AS account_status, {_LINEAGE}, {_payload(_ACCOUNT_FIELDS)} AS raw_payload
  FROM wallet_accounts
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY {_instant('updated_at')} DESC NULLS LAST,
          ingested_at DESC, source_file DESC, {_ties(_ACCOUNT_FIELDS)}) = 1
),
sr AS (
  SELECT CASE WHEN regexp_matches(rate_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_cast(rate_date AS DATE) END AS rate_date,
         upper(base_currency) AS base_currency, upper(quote_currency) AS quote_currency,
         try_cast(exchange_rate AS DECIMAL(18,8)) AS exchange_rate, {_LINEAGE}, {_payload(_RATE_FIELDS)} AS raw_payload
  FROM fx_rate_feed
  QUALIFY row_number() OVER (
          PARTITION BY CASE WHEN regexp_matches(rate_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_cast(rate_date AS DATE) END,
                       upper(base_currency), upper(quote_currency)
          ORDER BY ingested_at DESC, source_file DESC, exchange_rate DESC NULLS LAST) = 1
),
lt AS (
  SELECT transaction_id, account_id, {_instant('transaction_timestamp')} AS transaction_timestamp,
         {_instant('updated_at')} AS record_updated_at, upper(transaction_type) AS transaction_type,
         upper(channel) AS channel, try_cast(amount AS DECIMAL(18,2)) AS amount, upper(currency) AS currency,
         upper(status) AS status, {_LINEAGE}, {_payload(_TX_FIELDS)} AS raw_payload
  FROM wallet_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {_instant('updated_at')} DESC NULLS LAST,
          ingested_at DESC, source_file DESC, {_ties(_TX_FIELDS)}) = 1
),
ct AS (
  SELECT lt.*, a.customer_id, a.account_currency, CAST(lt.transaction_timestamp AS DATE) AS transaction_date,
         r.exchange_rate,
         CASE WHEN lt.currency = 'USD' THEN lt.amount
              ELSE try_cast(CAST(lt.amount AS DECIMAL(28,2)) * r.exchange_rate AS DECIMAL(18,2)) END AS amount_usd,
         CASE WHEN a.account_currency IS NULL THEN NULL WHEN lt.currency IS NULL THEN false
              ELSE lt.currency <> a.account_currency END AS is_international,
         CASE WHEN a.customer_id IS NULL THEN 'INVALID_ACCOUNT'
              WHEN lt.status NOT IN ('PENDING', 'SETTLED', 'FAILED', 'REVERSED') THEN 'INVALID_STATUS'
              WHEN lt.transaction_timestamp > coalesce(lt.record_updated_at, lt.ingested_at) THEN 'FUTURE_TIMESTAMP'
              WHEN lt.transaction_type = 'PURCHASE' AND lt.amount <= 0 THEN 'NON_POSITIVE_PURCHASE_AMOUNT'
              WHEN lt.currency <> 'USD' AND r.exchange_rate IS NULL THEN 'MISSING_FX_RATE' END AS rejection_reason
  FROM lt
  LEFT JOIN sa a ON a.account_id = lt.account_id
  LEFT JOIN sr r ON r.rate_date = CAST(lt.transaction_timestamp AS DATE) AND r.base_currency = lt.currency
                AND r.quote_currency = 'USD'
),
st AS (SELECT * FROM ct WHERE rejection_reason IS NULL AND amount_usd IS NOT NULL),
fact AS (
  SELECT transaction_id, customer_id, account_id, transaction_date, transaction_timestamp, transaction_type, channel,
         currency, amount, amount_usd,
         CASE WHEN amount_usd IS NULL THEN NULL
              WHEN status = 'SETTLED' AND transaction_type = 'PURCHASE'
              THEN CAST(amount_usd * 0.01 AS DECIMAL(18,2)) ELSE 0.00::DECIMAL(18,2) END AS fee_amount_usd,
         is_international, status, ingestion_batch_id, record_updated_at
  FROM st
),
daily AS (
  SELECT transaction_date, customer_id, count(*) AS transaction_count,
         CAST(sum(amount_usd) AS DECIMAL(18,2)) AS total_spend_usd,
         CAST(sign(sum(CAST(amount_usd * 100 AS HUGEINT)))
              * ((((2 * abs(sum(CAST(amount_usd * 100 AS HUGEINT))) * 10000 + count(*)) // (2 * count(*))) + 5000) // 10000)
              AS DECIMAL(18,0)) / 100 AS average_transaction_usd_raw,
         CAST(sum(CASE WHEN is_international THEN amount_usd ELSE 0 END) AS DECIMAL(18,2)) AS international_spend_usd
  FROM fact WHERE status = 'SETTLED' GROUP BY ALL
),
monthly AS (
  SELECT CAST(date_trunc('month', transaction_date) AS TIMESTAMP) AS revenue_month, count(*) AS settled_transaction_count,
         CAST(sum(amount_usd) AS DECIMAL(18,2)) AS settled_volume_usd, CAST(sum(fee_amount_usd) AS DECIMAL(18,2)) AS revenue_usd
  FROM fact WHERE status = 'SETTLED' GROUP BY ALL
),
sp AS (SELECT * FROM fact WHERE status = 'SETTLED' AND transaction_type = 'PURCHASE'),
signals AS (
  SELECT transaction_id, customer_id, transaction_date AS signal_date, 'LARGE_SETTLED_PURCHASE' AS signal_type,
         'HIGH' AS risk_level, amount_usd, channel FROM sp WHERE amount_usd >= 100
  UNION ALL
  SELECT transaction_id, customer_id, transaction_date, 'INTERNATIONAL_PURCHASE', 'MEDIUM', amount_usd, channel
  FROM sp WHERE is_international
  UNION ALL
  SELECT DISTINCT b.transaction_id, b.customer_id, b.transaction_date, 'MULTI_CHANNEL_24H', 'MEDIUM', b.amount_usd, b.channel
  FROM sp b JOIN sp o ON b.customer_id = o.customer_id AND b.transaction_id <> o.transaction_id
       AND b.channel <> o.channel
       AND abs(floor(epoch(b.transaction_timestamp)) - floor(epoch(o.transaction_timestamp))) <= 86400
)
"""

_ACCEPTED = (
    "transaction_id, customer_id, account_id, transaction_date, transaction_timestamp, record_updated_at, "
    "transaction_type, channel, amount, currency, exchange_rate, amount_usd, status, is_international, "
    "ingestion_batch_id, source_file, ingested_at, record_loaded_date, raw_payload"
)
_REJECTED = (
    "transaction_id, account_id, transaction_timestamp, record_updated_at, transaction_type, channel, amount, "
    "currency, status, ingestion_batch_id, source_file, ingested_at, record_loaded_date, rejection_reason, raw_payload"
)

# Final SELECT of each query, over the CTEs above.
REBUILD_SQL = {
    "silver_customers": CTES + "SELECT * FROM sc",
    "silver_accounts": CTES + "SELECT * FROM sa",
    "silver_fx_rates": CTES + "SELECT * FROM sr",
    "latest_transaction_versions": CTES + "SELECT * FROM lt",
    "classified_transactions": CTES
    + "SELECT transaction_id, customer_id, account_currency, transaction_date, exchange_rate, amount_usd, "
    "is_international, rejection_reason FROM ct",
    "silver_transactions": CTES + f"SELECT {_ACCEPTED} FROM st",
    "silver_transactions_rejected": CTES + f"SELECT {_REJECTED} FROM ct WHERE rejection_reason IS NOT NULL",
    "unaccounted_transactions": CTES
    + "SELECT transaction_id, account_id, amount, currency, exchange_rate, status, source_file FROM ct "
    "WHERE rejection_reason IS NULL AND amount_usd IS NULL",
    "fact_transactions": CTES + "SELECT * FROM fact",
    "daily_customer_spend": CTES
    + "SELECT transaction_date, customer_id, transaction_count, total_spend_usd, "
    "CAST(average_transaction_usd_raw AS DECIMAL(18,2)) AS average_transaction_usd, international_spend_usd FROM daily",
    "monthly_revenue": CTES + "SELECT * FROM monthly",
    "suspicious_activity_signals": CTES + "SELECT * FROM signals",
}
REBUILD_SQL["spend_report"] = REBUILD_SQL["daily_customer_spend"]
REBUILD_SQL["revenue_report"] = REBUILD_SQL["monthly_revenue"]
REBUILD_SQL["signal_report"] = REBUILD_SQL["suspicious_activity_signals"]

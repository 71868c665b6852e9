"""DuckDB statements for the bronze, audit, quality and report queries.

They reuse the rebuild CTEs and state each result in plain SQL.
"""

from __future__ import annotations

from ledgerflow.sql.rebuild import CTES, _CUSTOMER_FIELDS, _ACCOUNT_FIELDS, _RATE_FIELDS, _TX_FIELDS, _payload


def _bronze(table: str, fields: list[str]) -> str:
    cols = ", ".join(fields)
    return (
        f"SELECT {cols}, batch_id, source_file, ingested_at, CAST(ingested_at AS DATE) AS record_loaded_date, "
        f"{_payload(fields)} AS raw_payload FROM {table}"
    )


_RATE_KEY = (
    "CASE WHEN regexp_matches(rate_date, '^\\d{4}-\\d{2}-\\d{2}$') THEN try_cast(rate_date AS DATE) END"
)

_SUPPORTED = "('USD', 'EUR', 'GBP', 'ARS', 'BRL')"

_QUALITY = """
SELECT check_kind, table_name, column_name, failures, failures = 0 AS passed FROM (
  SELECT 'not_null' AS check_kind, 'customers' AS table_name, 'customer_id' AS column_name, (SELECT count(*) FROM sc WHERE customer_id IS NULL) AS failures
  UNION ALL SELECT 'not_null', 'accounts', 'account_id', (SELECT count(*) FROM sa WHERE account_id IS NULL)
  UNION ALL SELECT 'not_null', 'accounts', 'customer_id', (SELECT count(*) FROM sa WHERE customer_id IS NULL)
  UNION ALL SELECT 'not_null', 'fx_rates', 'rate_date', (SELECT count(*) FROM sr WHERE rate_date IS NULL)
  UNION ALL SELECT 'not_null', 'fx_rates', 'exchange_rate', (SELECT count(*) FROM sr WHERE exchange_rate IS NULL)
  UNION ALL SELECT 'not_null', 'transactions', 'transaction_id', (SELECT count(*) FROM st WHERE transaction_id IS NULL)
  UNION ALL SELECT 'not_null', 'transactions', 'account_id', (SELECT count(*) FROM st WHERE account_id IS NULL)
  UNION ALL SELECT 'not_null', 'transactions', 'amount_usd', (SELECT count(*) FROM st WHERE amount_usd IS NULL)
  UNION ALL SELECT 'not_null', 'rejected', 'rejection_reason', (SELECT count(*) FROM ct WHERE rejection_reason IS NOT NULL AND rejection_reason IS NULL)
  UNION ALL SELECT 'not_null', 'fact', 'transaction_id', (SELECT count(*) FROM fact WHERE transaction_id IS NULL)
  UNION ALL SELECT 'not_null', 'fact', 'customer_id', (SELECT count(*) FROM fact WHERE customer_id IS NULL)
  UNION ALL SELECT 'not_null', 'fact', 'amount_usd', (SELECT count(*) FROM fact WHERE amount_usd IS NULL)
  UNION ALL SELECT 'not_null', 'daily_spend', 'transaction_date', (SELECT count(*) FROM daily WHERE transaction_date IS NULL)
  UNION ALL SELECT 'not_null', 'daily_spend', 'customer_id', (SELECT count(*) FROM daily WHERE customer_id IS NULL)
  UNION ALL SELECT 'not_null', 'monthly_revenue', 'revenue_month', (SELECT count(*) FROM monthly WHERE revenue_month IS NULL)
  UNION ALL SELECT 'not_null', 'signals', 'transaction_id', (SELECT count(*) FROM signals WHERE transaction_id IS NULL)
  UNION ALL SELECT 'not_null', 'signals', 'customer_id', (SELECT count(*) FROM signals WHERE customer_id IS NULL)
  UNION ALL SELECT 'not_null', 'signals', 'signal_type', (SELECT count(*) FROM signals WHERE signal_type IS NULL)
  UNION ALL SELECT 'not_null', 'signals', 'risk_level', (SELECT count(*) FROM signals WHERE risk_level IS NULL)
  UNION ALL SELECT 'unique', 'customers', 'customer_id', (SELECT count(*) FROM (SELECT customer_id FROM sc WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'unique', 'accounts', 'account_id', (SELECT count(*) FROM (SELECT account_id FROM sa WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'unique', 'transactions', 'transaction_id', (SELECT count(*) FROM (SELECT transaction_id FROM st WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'unique', 'fact', 'transaction_id', (SELECT count(*) FROM (SELECT transaction_id FROM fact WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'accepted_values', 'customers', 'customer_status', (SELECT count(DISTINCT customer_status) FROM sc WHERE customer_status NOT IN ('ACTIVE', 'DORMANT', 'SUSPENDED'))
  UNION ALL SELECT 'accepted_values', 'transactions', 'status', (SELECT count(DISTINCT status) FROM st WHERE status NOT IN ('PENDING', 'SETTLED', 'FAILED', 'REVERSED'))
  UNION ALL SELECT 'accepted_values', 'signals', 'signal_type', (SELECT count(DISTINCT signal_type) FROM signals WHERE signal_type NOT IN ('LARGE_SETTLED_PURCHASE', 'INTERNATIONAL_PURCHASE', 'MULTI_CHANNEL_24H'))
  UNION ALL SELECT 'accepted_values', 'signals', 'risk_level', (SELECT count(DISTINCT risk_level) FROM signals WHERE risk_level NOT IN ('HIGH', 'MEDIUM'))
  UNION ALL SELECT 'relationships', 'accounts', 'customer_id', (SELECT count(*) FROM sa WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM sc WHERE customer_id IS NOT NULL))
  UNION ALL SELECT 'relationships', 'transactions', 'account_id', (SELECT count(*) FROM st WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM sa WHERE account_id IS NOT NULL))
  UNION ALL SELECT 'unique_combination', 'fx_rates', 'rate_date,base_currency,quote_currency', (SELECT count(*) FROM (SELECT 1 FROM sr GROUP BY rate_date, base_currency, quote_currency HAVING count(*) > 1))
) q
"""

REPORT_SQL = {
    "ingest_customers_bronze": _bronze("wallet_customers", _CUSTOMER_FIELDS),
    "ingest_accounts_bronze": _bronze("wallet_accounts", _ACCOUNT_FIELDS),
    "ingest_fx_rates_bronze": _bronze("fx_rate_feed", _RATE_FIELDS),
    "ingest_transactions_bronze": _bronze("wallet_transactions", _TX_FIELDS),
    "ingest_feed_row_counts": """
        SELECT 'customers' AS feed, count(*) AS rows_landed FROM wallet_customers
        UNION ALL SELECT 'accounts', count(*) FROM wallet_accounts
        UNION ALL SELECT 'fx_rates', count(*) FROM fx_rate_feed
        UNION ALL SELECT 'transactions', count(*) FROM wallet_transactions""",
    "ingest_new_files_only": "SELECT * FROM (" + _bronze("wallet_transactions", _TX_FIELDS) + ") b "
    "WHERE batch_id = (SELECT min(batch_id) FROM wallet_transactions w WHERE w.source_file = b.source_file)",
    "raw_exact_duplicates": f"""
        SELECT {', '.join(_TX_FIELDS)}, source_file, count(*) AS copies, count(DISTINCT batch_id) AS loads
        FROM wallet_transactions GROUP BY ALL HAVING count(*) > 1""",
    "feed_reconciliation": CTES
    + f"""
        , per_load AS (
          SELECT 'customers' AS feed, batch_id, count(*) AS rows, count(DISTINCT customer_id) AS distinct_keys FROM wallet_customers GROUP BY 2
          UNION ALL SELECT 'accounts', batch_id, count(*), count(DISTINCT account_id) FROM wallet_accounts GROUP BY 2
          UNION ALL SELECT 'fx_rates', batch_id, count(*),
                 count(DISTINCT ({_RATE_KEY}, upper(base_currency), upper(quote_currency))) FROM fx_rate_feed GROUP BY 2
          UNION ALL SELECT 'transactions', batch_id, count(*), count(DISTINCT transaction_id) FROM wallet_transactions GROUP BY 2),
        owned AS (
          SELECT 'customers' AS feed, ingestion_batch_id AS batch_id, count(*) AS n FROM sc GROUP BY 2
          UNION ALL SELECT 'accounts', ingestion_batch_id, count(*) FROM sa GROUP BY 2
          UNION ALL SELECT 'fx_rates', ingestion_batch_id, count(*) FROM sr GROUP BY 2
          UNION ALL SELECT 'transactions', ingestion_batch_id, count(*) FROM lt GROUP BY 2)
        SELECT p.feed, p.batch_id, p.rows, p.distinct_keys, coalesce(o.n, 0) AS current_keys
        FROM per_load p LEFT JOIN owned o ON o.feed = p.feed AND o.batch_id = p.batch_id""",
    "fx_rate_corrections": CTES
    + f"""
        , lines AS (
          SELECT {_RATE_KEY} AS rate_date, upper(base_currency) AS base_currency, upper(quote_currency) AS quote_currency,
                 try_cast(exchange_rate AS DECIMAL(18,8)) AS rate, exchange_rate AS raw, ingested_at, source_file FROM fx_rate_feed),
        firsts AS (
          SELECT rate_date, base_currency, quote_currency, rate AS first_rate FROM lines WHERE rate IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY rate_date, base_currency, quote_currency
                                     ORDER BY ingested_at, source_file, raw NULLS FIRST) = 1),
        stats AS (
          SELECT rate_date, base_currency, quote_currency, count(*) AS versions, count(DISTINCT rate) AS rates,
                 min(ingested_at) AS first_load FROM lines GROUP BY ALL)
        SELECT s.rate_date, s.base_currency, s.quote_currency, s.versions, f.first_rate, r.exchange_rate AS final_rate,
               EXISTS (SELECT 1 FROM lines l WHERE l.rate_date IS NOT DISTINCT FROM s.rate_date
                       AND l.base_currency IS NOT DISTINCT FROM s.base_currency AND l.quote_currency IS NOT DISTINCT FROM s.quote_currency
                       AND l.ingested_at > s.first_load AND l.rate IS NOT NULL AND l.rate <> f.first_rate) AS changed_after_load
        FROM stats s
        JOIN firsts f ON f.rate_date IS NOT DISTINCT FROM s.rate_date AND f.base_currency IS NOT DISTINCT FROM s.base_currency
             AND f.quote_currency IS NOT DISTINCT FROM s.quote_currency
        JOIN sr r ON r.rate_date IS NOT DISTINCT FROM s.rate_date AND r.base_currency IS NOT DISTINCT FROM s.base_currency
             AND r.quote_currency IS NOT DISTINCT FROM s.quote_currency
        WHERE s.rates >= 2""",
    "quality_suite_results": CTES + _QUALITY,
    "extended_quality_checks": CTES
    + f"""
        SELECT check_kind, table_name, column_name, failures, failures = 0 AS passed FROM (
        SELECT 'supported_currency' AS check_kind, 'silver_transactions' AS table_name, 'currency' AS column_name,
               (SELECT count(*) FROM st WHERE currency NOT IN {_SUPPORTED}) AS failures
        UNION ALL SELECT 'supported_currency', 'silver_accounts', 'account_currency', (SELECT count(*) FROM sa WHERE account_currency NOT IN {_SUPPORTED})
        UNION ALL SELECT 'non_negative_rate', 'silver_fx_rates', 'exchange_rate', (SELECT count(*) FROM sr WHERE exchange_rate < 0)
        UNION ALL SELECT 'created_before_updated', 'silver_customers', 'created_at', (SELECT count(*) FROM sc WHERE created_at > updated_at)) q
        """,
    "daily_transaction_volume": CTES
    + """
        SELECT transaction_date, count(*) AS transactions, count(*) FILTER (WHERE status = 'SETTLED') AS settled_transactions,
               CAST(coalesce(sum(amount_usd) FILTER (WHERE status = 'SETTLED'), 0) AS DECIMAL(18,2)) AS settled_volume_usd,
               count(DISTINCT customer_id) AS customers
        FROM fact GROUP BY ALL""",
    "top_active_customers": CTES
    + """
        SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, customer_id) AS INTEGER) AS position, customer_id,
               count(*) AS transactions,
               CAST(coalesce(sum(amount_usd) FILTER (WHERE status = 'SETTLED'), 0) AS DECIMAL(18,2)) AS settled_volume_usd
        FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY transactions DESC, customer_id LIMIT 10""",
    "international_share_monthly": CTES
    + """
        SELECT CAST(date_trunc('month', transaction_date) AS TIMESTAMP) AS month, count(*) AS settled_purchases,
               count(*) FILTER (WHERE is_international) AS international_purchases,
               CAST(count(*) FILTER (WHERE is_international) AS DOUBLE) / count(*) AS international_share
        FROM sp GROUP BY ALL""",
    "failure_rate_daily": CTES
    + """
        SELECT transaction_date, count(*) AS transactions, count(*) FILTER (WHERE status = 'FAILED') AS failed,
               count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS rejected,
               CAST(count(*) FILTER (WHERE status = 'FAILED') AS DOUBLE) / count(*) AS failure_rate,
               CAST(count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS DOUBLE) / count(*) AS rejection_rate
        FROM ct GROUP BY ALL""",
    "monthly_revenue_by_channel_currency": CTES
    + """
        SELECT CAST(date_trunc('month', transaction_date) AS TIMESTAMP) AS revenue_month, channel, currency,
               count(*) AS settled_transaction_count, CAST(sum(amount_usd) AS DECIMAL(18,2)) AS settled_volume_usd,
               CAST(sum(fee_amount_usd) AS DECIMAL(18,2)) AS revenue_usd
        FROM fact WHERE status = 'SETTLED' GROUP BY ALL""",
    "spend_by_country_month": CTES
    + """
        SELECT CAST(date_trunc('month', f.transaction_date) AS TIMESTAMP) AS month, c.country_code,
               count(DISTINCT f.customer_id) AS customers, count(*) AS settled_transactions,
               CAST(sum(f.amount_usd) AS DECIMAL(18,2)) AS settled_volume_usd
        FROM fact f LEFT JOIN sc c ON c.customer_id = f.customer_id WHERE f.status = 'SETTLED' GROUP BY ALL""",
    "account_customer_mismatch": CTES
    + """
        SELECT f.transaction_id, f.customer_id, c.customer_status,
               CASE WHEN c.customer_id IS NULL THEN 'MISSING_CUSTOMER' ELSE 'INACTIVE_CUSTOMER' END AS issue
        FROM fact f LEFT JOIN sc c ON c.customer_id = f.customer_id
        WHERE c.customer_id IS NULL OR (c.customer_status IS NOT NULL AND c.customer_status <> 'ACTIVE')""",
    "busy_customer_signal_load": CTES
    + """
        , p AS (SELECT customer_id, transaction_date, count(*) AS purchases, count(DISTINCT channel) AS channels FROM sp GROUP BY ALL),
        m AS (SELECT customer_id, signal_date, count(*) AS n FROM signals WHERE signal_type = 'MULTI_CHANNEL_24H' GROUP BY ALL)
        SELECT p.customer_id, p.transaction_date, p.purchases, p.channels, coalesce(m.n, 0) AS multi_channel_signals
        FROM p LEFT JOIN m ON m.customer_id IS NOT DISTINCT FROM p.customer_id AND m.signal_date IS NOT DISTINCT FROM p.transaction_date""",
    "customer_risk_summary": CTES
    + """
        , s AS (SELECT customer_id,
                 count(*) FILTER (WHERE signal_type = 'LARGE_SETTLED_PURCHASE') AS large_count,
                 count(*) FILTER (WHERE signal_type = 'INTERNATIONAL_PURCHASE') AS international_count,
                 count(*) FILTER (WHERE signal_type = 'MULTI_CHANNEL_24H') AS multi_channel_count,
                 count(DISTINCT transaction_id) AS flagged_transactions FROM signals GROUP BY ALL),
        v AS (SELECT customer_id, CAST(sum(amount_usd) AS DECIMAL(18,2)) AS settled_purchase_usd FROM sp GROUP BY ALL)
        SELECT s.*, v.settled_purchase_usd FROM s LEFT JOIN v ON v.customer_id IS NOT DISTINCT FROM s.customer_id""",
    "frozen_account_activity": CTES
    + """
        SELECT a.account_id, a.account_status, a.updated_at AS status_since, count(*) AS transactions,
               CAST(sum(f.amount_usd) AS DECIMAL(18,2)) AS amount_usd
        FROM sa a JOIN fact f ON f.account_id = a.account_id AND f.transaction_timestamp >= a.updated_at
        WHERE a.account_status IN ('FROZEN', 'CLOSED') AND a.updated_at IS NOT NULL GROUP BY ALL""",
    "future_dated_transactions": CTES
    + """
        SELECT transaction_id, account_id, transaction_timestamp, record_updated_at,
               CAST(floor((epoch_us(transaction_timestamp) - epoch_us(TIMESTAMPTZ '2026-05-01 00:00:00+00')) / 1000000) AS BIGINT) AS seconds_ahead
        FROM lt WHERE transaction_timestamp > TIMESTAMPTZ '2026-05-01 00:00:00+00'""",
    "rejection_reason_daily_counts": CTES
    + """
        SELECT CAST(transaction_timestamp AS DATE) AS transaction_date, rejection_reason, count(*) AS transactions,
               CAST(sum(amount) AS DECIMAL(18,2)) AS amount_total
        FROM ct WHERE rejection_reason IS NOT NULL GROUP BY ALL""",
    "fx_rate_gaps": CTES
    + """
        SELECT currency, CAST(transaction_timestamp AS DATE) AS rate_date, count(*) AS transactions
        FROM lt WHERE currency IS NOT NULL AND currency <> 'USD' AND transaction_timestamp IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM sr WHERE sr.rate_date = CAST(lt.transaction_timestamp AS DATE)
                          AND sr.base_currency = lt.currency AND sr.quote_currency = 'USD')
        GROUP BY ALL""",
    "transactions_in_quote_currency": CTES
    + """
        , codes AS (
          SELECT lt.transaction_id, lt.amount, CAST(lt.transaction_timestamp AS DATE) AS d,
                 upper(coalesce(regexp_replace(json_extract_string(lt.raw_payload, '$.currency'), '^\\s+|\\s+$', '', 'g'), '')) AS currency_code
          FROM lt)
        SELECT c.transaction_id, c.currency_code,
               CASE WHEN c.currency_code = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE r.exchange_rate END AS exchange_rate,
               try_cast(CAST(c.amount AS DECIMAL(28,2)) * CASE WHEN c.currency_code = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE r.exchange_rate END
                        AS DECIMAL(18,2)) AS amount_in_quote
        FROM codes c LEFT JOIN sr r ON r.rate_date = c.d AND r.base_currency = c.currency_code AND r.quote_currency = 'USD'""",
    "currency_code_audit": CTES
    + """
        , codes AS (
          SELECT json_extract_string(raw_payload, '$.currency') AS raw,
                 upper(coalesce(regexp_replace(json_extract_string(raw_payload, '$.currency'), '^\\s+|\\s+$', '', 'g'), '')) AS currency_code
          FROM lt)
        SELECT currency_code, count(*) AS transactions, currency_code IN ('USD', 'EUR', 'GBP', 'ARS', 'BRL') AS supported,
               count(DISTINCT raw) + max(CASE WHEN raw IS NULL THEN 1 ELSE 0 END) AS raw_variants
        FROM codes GROUP BY currency_code""",
    "fee_revenue_by_account_type": CTES
    + """
        , per_account AS (
          SELECT CAST(date_trunc('month', transaction_date) AS TIMESTAMP) AS revenue_month, account_id,
                 count(*) AS n, sum(amount_usd) AS v, sum(fee_amount_usd) AS f
          FROM fact WHERE status = 'SETTLED' GROUP BY ALL)
        SELECT p.revenue_month, a.account_type, count(DISTINCT p.account_id) AS accounts, sum(p.n) AS settled_transactions,
               CAST(sum(p.v) AS DECIMAL(18,2)) AS settled_volume_usd, CAST(sum(p.f) AS DECIMAL(18,2)) AS revenue_usd
        FROM per_account p LEFT JOIN sa a ON a.account_id = p.account_id GROUP BY ALL""",
    "customer_churn_monthly": CTES
    + """
        , active AS (
          SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS TIMESTAMP) AS m
          FROM fact WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)
        SELECT p.m + INTERVAL 1 MONTH AS month, count(*) AS previous_customers,
               count(*) FILTER (WHERE a.customer_id IS NULL) AS churned_customers,
               CAST(count(*) FILTER (WHERE a.customer_id IS NULL) AS DOUBLE) / count(*) AS churn_rate
        FROM active p LEFT JOIN active a ON a.customer_id = p.customer_id AND a.m = p.m + INTERVAL 1 MONTH
        WHERE p.m < (SELECT max(m) FROM active) GROUP BY ALL""",
    "customer_first_activity": CTES
    + """
        , firsts AS (
          SELECT customer_id, count(*) AS accepted_transactions,
                 arg_min(transaction_id, (transaction_timestamp, transaction_id)) AS first_transaction_id,
                 min(transaction_timestamp) AS first_transaction_at,
                 arg_min(account_id, (transaction_timestamp, transaction_id)) AS account_id
          FROM fact WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL GROUP BY customer_id)
        SELECT f.customer_id, f.first_transaction_id, f.first_transaction_at, f.account_id, a.opened_at AS account_opened_at,
               CAST(floor((floor(epoch(f.first_transaction_at)) - floor(epoch(a.opened_at))) / 86400) AS BIGINT) AS days_from_opening,
               f.accepted_transactions
        FROM firsts f LEFT JOIN sa a ON a.account_id = f.account_id""",
}

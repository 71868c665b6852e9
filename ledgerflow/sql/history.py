"""DuckDB statements for the queries over periods and neighbouring events."""

from __future__ import annotations

from ledgerflow.sql.rebuild import _ACCOUNT_FIELDS, _CUSTOMER_FIELDS, _TX_FIELDS, CTES, _instant, _payload, _ties


def _versions(table: str, key: str, fields: list[str], values: str, where: str = "true") -> str:
    """The top version of each key and update time."""
    return f"""
        SELECT {key}, {_instant('updated_at')} AS since, {values} FROM {table} WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY {key}, {_instant('updated_at')}
                ORDER BY ingested_at DESC, source_file DESC, {_ties(fields)}) = 1"""


_ATTRIBUTES = "full_name, email, country_code, created_at, customer_status"

HISTORY_SQL = {
    "customer_history": f"""
        WITH v AS ({_versions('wallet_customers', 'customer_id', _CUSTOMER_FIELDS, f'''full_name, lower(email) AS email,
                   upper(country_code) AS country_code, {_instant('created_at')} AS created_at, upper(customer_status) AS customer_status''')}),
        d AS (SELECT *, row({_ATTRIBUTES}) AS state FROM v
              QUALIFY since IS NOT NULL OR max(since) OVER (PARTITION BY customer_id) IS NULL),
        s AS (SELECT * FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY since)
              QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w),
        p AS (SELECT *, lead(since) OVER (PARTITION BY customer_id ORDER BY since) AS until FROM s)
        SELECT customer_id, {_ATTRIBUTES}, since AS valid_from, until AS valid_to, until IS NULL AS is_current FROM p""",
    "transactions_with_status_at_event": CTES
    + f"""
        , av AS ({_versions('wallet_accounts', 'account_id', _ACCOUNT_FIELDS, 'upper(account_status) AS account_status')}),
        cv AS ({_versions('wallet_customers', 'customer_id', _CUSTOMER_FIELDS, 'upper(customer_status) AS customer_status, upper(country_code) AS country_code')}),
        a AS (SELECT *, lead(since) OVER (PARTITION BY account_id ORDER BY since) AS until FROM av WHERE since IS NOT NULL),
        c AS (SELECT *, lead(since) OVER (PARTITION BY customer_id ORDER BY since) AS until FROM cv WHERE since IS NOT NULL)
        SELECT f.transaction_id, f.customer_id, f.account_id, f.transaction_timestamp, a.account_status, c.customer_status, c.country_code
        FROM fact f
        LEFT JOIN a ON a.account_id = f.account_id AND f.transaction_timestamp >= a.since AND (a.until IS NULL OR f.transaction_timestamp < a.until)
        LEFT JOIN c ON c.customer_id = f.customer_id AND f.transaction_timestamp >= c.since AND (c.until IS NULL OR f.transaction_timestamp < c.until)""",
    "status_transition_times": f"""
        WITH v AS ({_versions('wallet_transactions', 'transaction_id', _TX_FIELDS, 'upper(status) AS status', f"status IS NOT NULL AND {_instant('updated_at')} IS NOT NULL")}),
        s AS (SELECT * FROM v QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY transaction_id ORDER BY since)),
        m AS (SELECT transaction_id, status AS from_status, lead(status) OVER w AS to_status, epoch_us(lead(since) OVER w) - epoch_us(since) AS us
              FROM s WINDOW w AS (PARTITION BY transaction_id ORDER BY since))
        SELECT from_status, to_status, count(DISTINCT transaction_id) AS transactions, count(*) AS moves,
               CAST(sum(us) AS DOUBLE) / count(*) / 3600000000 AS mean_hours
        FROM m GROUP BY ALL""",
    "repeated_charges": CTES
    + """
        , c AS (SELECT *, CAST(floor(epoch(transaction_timestamp)) AS BIGINT) AS sec FROM sp WHERE transaction_timestamp IS NOT NULL),
        p AS (SELECT *, lag(transaction_id) OVER w AS previous_transaction_id, sec - lag(sec) OVER w AS seconds_apart
              FROM c WINDOW w AS (PARTITION BY account_id, amount, currency ORDER BY transaction_timestamp, transaction_id))
        SELECT transaction_id, previous_transaction_id, customer_id, account_id, seconds_apart, amount_usd FROM p WHERE seconds_apart <= 86400""",
    "erase_customer_data": f"""
        WITH e AS (
          SELECT * REPLACE (CASE WHEN erased THEN NULL ELSE full_name END AS full_name, CASE WHEN erased THEN NULL ELSE email END AS email)
          FROM (SELECT *, customer_id IN ('C000000000001', 'C000000000003', 'C990000000001') AS erased FROM wallet_customers))
        SELECT {', '.join(_CUSTOMER_FIELDS)}, batch_id, source_file, ingested_at, CAST(ingested_at AS DATE) AS record_loaded_date,
               {_payload(_CUSTOMER_FIELDS)} AS raw_payload FROM e""",
}

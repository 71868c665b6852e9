"""A plain load-after-load simulation in DuckDB, used as the brute-force
check for the one-pass replay: every load is run in turn against
stored tables, exactly as the incremental rules describe."""

from __future__ import annotations

from ledgerflow.sql.rebuild import CTES

RAW = {"wallet_customers": "raw_customers", "wallet_accounts": "raw_accounts", "fx_rate_feed": "raw_rates", "wallet_transactions": "raw_tx"}

ENTITIES = {
    "customers": ("sc", "stored_customers", ["customer_id"], "updated_at"),
    "accounts": ("sa", "stored_accounts", ["account_id"], "updated_at"),
    "fx_rates": ("sr", "stored_rates", ["rate_date", "base_currency", "quote_currency"], "rate_date"),
}


def _restrict(con, k: str) -> None:
    for view, raw in RAW.items():
        con.execute(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {raw} WHERE batch_id <= '{k}'")


def _refresh_entity(con, name: str, marks: list) -> None:
    cte, stored, keys, mark_col = ENTITIES[name]
    con.execute(f"CREATE OR REPLACE TEMP TABLE __latest AS {CTES} SELECT * FROM {cte}")
    exists = con.execute(f"SELECT count(*) FROM information_schema.tables WHERE table_name = '{stored}'").fetchall()[0][0]
    if not exists:
        con.execute(f"CREATE TABLE {stored} AS SELECT * FROM __latest WHERE false")
    mark = con.execute(
        f"SELECT coalesce(max(CAST({mark_col} AS TIMESTAMPTZ)), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM {stored}"
    ).fetchall()[0][0]
    marks.append(mark)
    con.execute(f"CREATE OR REPLACE TEMP TABLE __kept AS SELECT * FROM __latest WHERE CAST({mark_col} AS TIMESTAMPTZ) >= ?", [mark])
    match = " AND ".join(f"s.{k} IS NOT DISTINCT FROM __kept.{k}" for k in keys)
    con.execute(f"DELETE FROM {stored} s WHERE EXISTS (SELECT 1 FROM __kept WHERE {match})")
    con.execute(f"INSERT INTO {stored} SELECT * FROM __kept")


def run_entity(con, name: str) -> tuple[list, list]:
    """Run every load of one entity feed in turn; return (loads, marks)."""
    raw = {"customers": "raw_customers", "accounts": "raw_accounts", "fx_rates": "raw_rates"}[name]
    loads = [r[0] for r in con.execute(f"SELECT DISTINCT batch_id FROM {raw} ORDER BY 1").fetchall()]
    marks: list = []
    for k in loads:
        _restrict(con, k)
        _refresh_entity(con, name, marks)
    return loads, marks


def run_transactions(con) -> list:
    """Run every load of all feeds in turn; return the quarantine releases
    ``(transaction_id, rejected_load, released_load, reason)``."""
    loads = [
        r[0]
        for r in con.execute(
            "SELECT DISTINCT batch_id FROM (SELECT batch_id FROM raw_tx UNION SELECT batch_id FROM raw_accounts "
            "UNION SELECT batch_id FROM raw_rates) ORDER BY 1"
        ).fetchall()
    ]
    ct = CTES.replace("LEFT JOIN sa a ON", "LEFT JOIN stored_accounts a ON").replace("LEFT JOIN sr r ON", "LEFT JOIN stored_rates r ON")
    released = set()
    previous: tuple[str, dict] | None = None
    for k in loads:
        _restrict(con, k)
        _refresh_entity(con, "accounts", [])
        _refresh_entity(con, "fx_rates", [])
        con.execute(f"CREATE OR REPLACE TEMP TABLE __ct AS {ct} SELECT * FROM ct")
        exists = con.execute("SELECT count(*) FROM information_schema.tables WHERE table_name = 'stored_tx'").fetchall()[0][0]
        if not exists:
            con.execute("CREATE TABLE stored_tx AS SELECT * FROM __ct WHERE false")
        con.execute(
            """CREATE OR REPLACE TEMP TABLE __cand AS SELECT c.* FROM __ct c
               LEFT JOIN stored_tx t ON t.transaction_id = c.transaction_id
               WHERE c.rejection_reason IS NULL AND c.amount_usd IS NOT NULL AND NOT (
                 t.transaction_id IS NOT NULL AND c.record_updated_at IS NOT NULL AND t.record_updated_at IS NOT NULL AND (
                   t.record_updated_at > c.record_updated_at OR (t.record_updated_at = c.record_updated_at AND
                   coalesce(t.ingested_at, TIMESTAMPTZ '1900-01-01 00:00:00+00') >= coalesce(c.ingested_at, TIMESTAMPTZ '1900-01-01 00:00:00+00'))))"""
        )
        con.execute("DELETE FROM stored_tx s WHERE EXISTS (SELECT 1 FROM __cand c WHERE c.transaction_id = s.transaction_id)")
        con.execute("INSERT INTO stored_tx SELECT * FROM __cand")
        rows = con.execute(
            "SELECT transaction_id, rejection_reason, source_file, ingested_at, record_updated_at FROM __ct"
        ).fetchall()
        current = {r[0]: (r[1], r[2:]) for r in rows}
        if previous is not None:
            j, before = previous
            for tx, (reason, version) in before.items():
                if reason is not None and current[tx][0] is None and current[tx][1] == version:
                    released.add((tx, j, k, reason))
        previous = (k, current)
    return released

"""The one-pass replay of incremental loads equals running every load in turn."""

from __future__ import annotations

import duckdb
import pytest

from ledgerflow import jobs
from ledgerflow.sql.rebuild import CTES
from tests.conftest import data_dir
from tests.loadreplay import RAW, run_entity, run_transactions
from tests.rowcompare import assert_same, duck_rows, spark_rows

FOLDERS = ["sf0.001", "odd"]


def _con(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for view, raw in RAW.items():
        con.execute(f"CREATE TABLE {raw} AS SELECT * FROM read_parquet('{root}/{view}.parquet')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "name,job,stored",
    [
        ("customers", jobs.refresh_customers_incremental, "stored_customers"),
        ("accounts", jobs.refresh_accounts_incremental, "stored_accounts"),
        ("fx_rates", jobs.refresh_fx_rates_incremental, "stored_rates"),
    ],
)
def test_entity_refresh_matches_load_by_load(spark, folder, name, job, stored):
    root = data_dir(folder)
    con = _con(root)
    loads, marks = run_entity(con, name)
    assert_same(spark_rows(job(spark, root)), duck_rows(con, f"SELECT * FROM {stored}"))
    got = {r.batch_id: r.mark for r in jobs.entity_high_water_marks(spark, root).where(f"entity = '{name}'").collect()}
    expected = {k: m.replace(tzinfo=None) for k, m in zip(loads, marks)}
    assert got == expected


@pytest.fixture(scope="module")
def tx_runs():
    out = {}
    for folder in FOLDERS:
        con = _con(data_dir(folder))
        out[folder] = (con, run_transactions(con))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_transaction_refresh_matches_load_by_load(spark, tx_runs, folder):
    con, _ = tx_runs[folder]
    cols = (
        "transaction_id, customer_id, account_id, transaction_date, transaction_timestamp, record_updated_at, "
        "transaction_type, channel, amount, currency, exchange_rate, amount_usd, status, is_international, "
        "ingestion_batch_id, source_file, ingested_at, record_loaded_date, raw_payload"
    )
    got = jobs.refresh_transactions_incremental(spark, data_dir(folder))
    assert_same(spark_rows(got), duck_rows(con, f"SELECT {cols} FROM stored_tx"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_releases_match_load_by_load(spark, tx_runs, folder):
    _, expected = tx_runs[folder]
    got = {tuple(r) for r in jobs.quarantine_releases(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_revenue_as_of_each_load_matches_rebuilds(spark, folder):
    root = data_dir(folder)
    con = _con(root)
    loads = [
        r[0]
        for r in con.execute(
            "SELECT DISTINCT batch_id FROM (SELECT batch_id FROM raw_tx UNION SELECT batch_id FROM raw_accounts "
            "UNION SELECT batch_id FROM raw_rates) ORDER BY 1"
        ).fetchall()
    ]
    expected = []
    for k in loads:
        for view, raw in RAW.items():
            con.execute(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {raw} WHERE batch_id <= '{k}'")
        expected += [(k, *row) for row in con.execute(CTES + "SELECT * FROM monthly").fetchall()]
    from collections import Counter

    from tests.rowcompare import norm

    assert_same(spark_rows(jobs.monthly_revenue_as_of_batch(spark, root)), Counter(tuple(norm(v) for v in r) for r in expected))


@pytest.mark.parametrize("folder", FOLDERS)
def test_drift_matches_load_by_load(spark, tx_runs, folder):
    con, _ = tx_runs[folder]
    for view, raw in RAW.items():
        con.execute(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {raw}")
    con.execute(f"CREATE OR REPLACE TEMP TABLE __rebuild AS {CTES} SELECT * FROM st")
    con.execute(f"CREATE OR REPLACE TEMP TABLE __rejected AS {CTES} SELECT transaction_id, rejection_reason FROM ct WHERE rejection_reason IS NOT NULL")
    cols = [
        "customer_id", "account_id", "transaction_date", "transaction_timestamp", "record_updated_at", "transaction_type",
        "channel", "amount", "currency", "exchange_rate", "amount_usd", "status", "is_international", "ingestion_batch_id",
        "source_file", "ingested_at", "record_loaded_date", "raw_payload",
    ]
    differs = " OR ".join(f"i.{c} IS DISTINCT FROM r.{c}" for c in cols)
    sql = f"""
      SELECT coalesce(i.transaction_id, r.transaction_id) AS transaction_id,
             CASE WHEN r.transaction_id IS NULL THEN 'ONLY_INCREMENTAL'
                  WHEN i.transaction_id IS NULL THEN 'ONLY_REBUILD'
                  WHEN i.source_file IS DISTINCT FROM r.source_file OR i.ingested_at IS DISTINCT FROM r.ingested_at
                       OR i.record_updated_at IS DISTINCT FROM r.record_updated_at THEN 'OTHER_VERSION'
                  ELSE 'OTHER_VALUES' END AS kind,
             q.rejection_reason AS rebuild_reason
      FROM stored_tx i FULL JOIN __rebuild r ON i.transaction_id = r.transaction_id
      LEFT JOIN __rejected q ON q.transaction_id = coalesce(i.transaction_id, r.transaction_id)
      WHERE i.transaction_id IS NULL OR r.transaction_id IS NULL OR {differs}"""
    assert_same(spark_rows(jobs.incremental_rebuild_drift(spark, data_dir(folder))), duck_rows(con, sql))


@pytest.mark.parametrize("folder", FOLDERS)
def test_versions_newer_than_target(spark, folder):
    root = data_dir(folder)
    con = _con(root)
    cutoff = jobs.TARGET_CUTOFF_LOAD
    for view, raw in RAW.items():
        con.execute(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {raw} WHERE batch_id <= '{cutoff}'")
    con.execute(f"CREATE TEMP TABLE __target AS {CTES} SELECT * FROM st")
    for view, raw in RAW.items():
        con.execute(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {raw} WHERE batch_id > '{cutoff}'")
    con.execute(f"CREATE TEMP TABLE __incoming AS {CTES} SELECT * FROM lt")
    sql = """
      SELECT n.transaction_id, n.record_updated_at, n.ingested_at, n.source_file, t.transaction_id IS NULL AS is_new_key
      FROM __incoming n LEFT JOIN __target t ON t.transaction_id = n.transaction_id
      WHERE NOT (t.transaction_id IS NOT NULL AND n.record_updated_at IS NOT NULL AND t.record_updated_at IS NOT NULL AND (
            t.record_updated_at > n.record_updated_at OR (t.record_updated_at = n.record_updated_at AND
            coalesce(t.ingested_at, TIMESTAMPTZ '1900-01-01 00:00:00+00') >= coalesce(n.ingested_at, TIMESTAMPTZ '1900-01-01 00:00:00+00'))))"""
    assert_same(spark_rows(jobs.versions_newer_than_target(spark, root)), duck_rows(con, sql))


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_records_match_load_by_load(spark, folder):
    root = data_dir(folder)
    con = _con(root)
    expected = []
    from ledgerflow.operators.conform import ACCOUNT_COLUMNS, CUSTOMER_COLUMNS, RATE_COLUMNS

    for name, cte, stored, keys, cols in (
        ("customers", "sc", "stored_customers", ["customer_id"], CUSTOMER_COLUMNS),
        ("accounts", "sa", "stored_accounts", ["account_id"], ACCOUNT_COLUMNS),
        ("fx_rates", "sr", "stored_rates", ["rate_date", "base_currency", "quote_currency"], RATE_COLUMNS),
    ):
        run_entity(con, name)
        for view, raw in RAW.items():
            con.execute(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {raw}")
        match = " AND ".join(f"s.{k} IS NOT DISTINCT FROM r.{k}" for k in keys)
        record_key = (
            "concat_ws('|', coalesce(strftime(r.rate_date, '%Y-%m-%d'), ''), coalesce(r.base_currency, ''), coalesce(r.quote_currency, ''))"
            if name == "fx_rates"
            else f"r.{keys[0]}"
        )
        rows = con.execute(
            f"""{CTES} SELECT '{name}', {record_key}, r.ingestion_batch_id, s.ingestion_batch_id
                FROM {cte} r LEFT JOIN {stored} s ON {match}
                WHERE s.ingestion_batch_id IS NULL OR {" OR ".join(f"r.{c} IS DISTINCT FROM s.{c}" for c in cols)}"""
        ).fetchall()
        expected += rows
    from collections import Counter

    from tests.rowcompare import norm

    assert_same(
        spark_rows(jobs.late_records_skipped_by_watermark(spark, root)),
        Counter(tuple(norm(v) for v in r) for r in expected),
    )

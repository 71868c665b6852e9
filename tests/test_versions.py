"""Version choice, the newer-version filter, upserts and quality checks."""

from __future__ import annotations

import datetime as dt


from ledgerflow.feeds import FX_RATES
from ledgerflow.operators import conform

T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 1, 2)
T2 = dt.datetime(2026, 1, 3)


def test_latest_version_and_tie_breaks(spark):
    rows = [
        ("C1", "old", "a@x", "us", "2026-01-01T00:00:00Z", "2026-01-01T00:00:00Z", "ACTIVE", "b1", "f1", T0),
        ("C1", "new", "B@X", "us", "2026-01-01T00:00:00Z", "2026-01-02T00:00:00Z", "active", "b2", "f2", T1),
        ("C1", "stale", "c@x", "us", "2026-01-01T00:00:00Z", "2026-01-01T12:00:00Z", "ACTIVE", "b3", "f3", T2),
        ("C2", "v1", "d@x", "br", "2026-01-01T00:00:00Z", None, "ACTIVE", "b1", "f1", T0),
        ("C2", "v2", "e@x", "br", "2026-01-01T00:00:00Z", "not a time", "ACTIVE", "b2", "f2", T1),
        ("C3", "same", "f@x", "ar", "2026-01-01T00:00:00Z", "2026-01-01T00:00:00Z", "ACTIVE", "b1", "f1", T0),
        ("C3", "same-later-file", "g@x", "ar", "2026-01-01T00:00:00Z", "2026-01-01T00:00:00Z", "ACTIVE", "b1", "f2", T0),
    ]
    cols = "customer_id string, full_name string, email string, country_code string, created_at string, updated_at string, customer_status string, batch_id string, source_file string, ingested_at timestamp"
    got = {r.customer_id: r for r in conform.conform_customers(spark.createDataFrame(rows, cols)).collect()}
    assert got["C1"].full_name == "new" and got["C1"].email == "b@x" and got["C1"].customer_status == "ACTIVE"
    assert got["C2"].full_name == "v2" and got["C2"].updated_at is None
    assert got["C3"].full_name == "same-later-file"


def test_rate_correction_in_a_second_file_wins(spark):
    rows = [
        ("2026-02-01", "brl", "USD", "0.18", "b1", "fx_000.jsonl", T0),
        ("2026-02-01", "BRL", "USD", "0.185", "b1", "fx_001.jsonl", T0),
        ("2026-02-01", "EUR", "USD", None, "b1", "fx_000.jsonl", T0),
    ]
    df = spark.createDataFrame(rows, FX_RATES.landed_schema)
    got = {r.base_currency: r.exchange_rate for r in conform.conform_fx_rates(df).collect()}
    assert str(got["BRL"]) == "0.18500000" and got["EUR"] is None


TARGET_COLS = "transaction_id string, record_updated_at timestamp, ingested_at timestamp"


def test_schema_evolution_upsert_job(spark):
    from ledgerflow import jobs
    from ledgerflow.plans.rebuild import from_root
    from tests.conftest import data_dir

    root = data_dir("sf0.001")
    got = jobs.schema_evolution_upsert(spark, root)
    current = from_root(spark, root).silver_accounts
    assert got.columns == current.columns and got.schema == current.schema
    rows = {r.account_id: r for r in got.collect()}
    latest = {r.account_id: r for r in current.collect()}
    assert set(rows) <= set(latest)
    # Rows upserted under the current model equal the rebuilt rows; rows kept
    # from the older model have no status, since that column is new.
    upserted = [a for a, r in rows.items() if r.account_status is not None]
    assert upserted and all(rows[a] == latest[a] for a in upserted)
    assert any(r.account_status is None for r in rows.values())

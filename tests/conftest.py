"""Shared fixtures: one local Spark session, the test tables and DuckDB views."""

from __future__ import annotations

import os
import time

import duckdb
import pytest

from ledgerflow.session import local_session

# Collected timestamps are rendered in the process zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()

WALLET_TABLES = ("wallet_customers", "wallet_accounts", "fx_rate_feed", "wallet_transactions")


def data_dir(name: str) -> str:
    """Folder of one test scale (sf0.001, sf0.01, sf0.1) or the odd-rows copy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = local_session("ledgerflow-tests", partitions=8)
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in WALLET_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con

"""The rebuild jobs match their DuckDB statements row for row, on clean and odd tables."""

from __future__ import annotations

import pytest

from ledgerflow import jobs
from ledgerflow.sql import REBUILD_SQL
from tests.conftest import data_dir, duck
from tests.rowcompare import assert_same, duck_rows, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REBUILD_SQL))
def test_matches_duckdb_statement(spark, folder, name):
    root = data_dir(folder)
    got = getattr(jobs, name)(spark, root)
    assert_same(spark_rows(got), duck_rows(duck(root), REBUILD_SQL[name]))

"""Refresh jobs that keep their tables: repeating a run changes nothing, new loads are merged in."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from tests.conftest import WALLET_TABLES, data_dir
from tests.rowcompare import assert_same, spark_rows

REFRESHES = (
    jobs.refresh_customers_incremental,
    jobs.refresh_accounts_incremental,
    jobs.refresh_fx_rates_incremental,
    jobs.refresh_transactions_incremental,
)


@pytest.fixture(scope="module")
def early(spark, tmp_path_factory):
    """A folder that holds only the first half of the loads."""
    folder = tmp_path_factory.mktemp("early")
    loads = sorted(r.batch_id for r in spark.read.parquet(f"{data_dir('sf0.001')}/wallet_transactions.parquet").select("batch_id").distinct().collect())
    for table in WALLET_TABLES:
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        rows.where(F.col("batch_id") <= loads[len(loads) // 2]).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("refresh", REFRESHES)
def test_refresh_of_a_stored_table(spark, early, tmp_path, refresh):
    warehouse = str(tmp_path / "tables")
    first = spark_rows(refresh(spark, early, warehouse))
    assert_same(spark_rows(refresh(spark, early, warehouse)), first)
    later = spark_rows(refresh(spark, data_dir("sf0.001"), warehouse))
    assert_same(later, spark_rows(refresh(spark, data_dir("sf0.001"))))

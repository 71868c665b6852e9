"""The nightly job, load by load and in one pass: results, reruns, stops, names and what each load changed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from tests import wallet_loads
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def landed(spark):
    return wallet_loads.landed(spark)


def amounts(df):
    return {r.transaction_id: r.amount_usd for r in df.collect()}


def test_ingest_and_nightly_share_one_history(spark, tmp_path):
    root, warehouse = data_dir("sf0.001"), str(tmp_path)
    lines = spark.read.parquet(f"{root}/wallet_customers.parquet").count()
    jobs.ingest_customers_bronze(spark, root, warehouse)
    jobs.nightly_batch_run(spark, root, warehouse)
    jobs.ingest_customers_bronze(spark, root, warehouse)
    assert spark.table("bronze.bronze_customers_raw").count() == 3 * lines


def test_erasure_leaves_no_readable_copy(spark, tmp_path):
    import pandas as pd

    root, warehouse = data_dir("sf0.001"), str(tmp_path)
    jobs.ingest_customers_bronze(spark, root, warehouse)
    jobs.silver_customers(spark, root, warehouse)
    jobs.customer_history(spark, root, warehouse)
    asked = [r.customer_id for r in spark.table("silver.silver_customers").where("full_name is not null and email is not null").orderBy("customer_id").limit(2).collect()]
    names = {name for r in spark.table("bronze.bronze_customers_raw").where(F.col("customer_id").isin(asked)).collect() for name in (r.full_name, r.email) if name}
    others = {name for r in spark.table("bronze.bronze_customers_raw").where(~F.col("customer_id").isin(asked)).collect() for name in (r.full_name, r.email)}
    before = spark.table("bronze.bronze_customers_raw").count()
    for _ in range(2):
        assert jobs.erase_customer_data(spark, root, warehouse, tuple(asked)).count() == before
    text = " ".join(pd.read_parquet(path).to_json(force_ascii=False) for path in tmp_path.rglob("*.parquet"))
    assert names - others and not any(name in text for name in names - others)
    assert spark.table("gold.gold_customer_history").where(F.col("customer_id").isin(asked)).count() >= 2

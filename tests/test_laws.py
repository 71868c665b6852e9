"""Laws the rebuild obeys on the odd tables: partitions, uniqueness, order and repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.plans.rebuild import Layers, read_feeds
from tests.conftest import data_dir
from tests.rowcompare import assert_same, spark_rows


def test_outputs_partition_latest_versions(spark):
    layers = Layers(read_feeds(spark, data_dir("odd")))
    latest = {r.transaction_id for r in layers.latest_transactions.select("transaction_id").collect()}
    accepted = [r.transaction_id for r in layers.silver_transactions.select("transaction_id").collect()]
    rejected = [r.transaction_id for r in layers.silver_transactions_rejected.select("transaction_id").collect()]
    unaccounted = [r.transaction_id for r in layers.unaccounted_transactions.select("transaction_id").collect()]
    everything = accepted + rejected + unaccounted
    assert len(everything) == len(set(everything)) == len(latest)
    assert set(everything) == latest


def test_order_and_exact_repeats_do_not_change_results(spark):
    feeds = read_feeds(spark, data_dir("odd"))
    shuffled = {
        name: df.unionByName(df.where(F.xxhash64(*df.columns) % 3 == 0)).repartition(7).sortWithinPartitions(F.rand(11))
        for name, df in feeds.items()
    }
    base, noisy = Layers(feeds), Layers(shuffled)
    for table in ("silver_customers", "silver_accounts", "silver_fx_rates", "latest_transactions", "suspicious_activity_signals"):
        assert_same(spark_rows(getattr(noisy, table)), spark_rows(getattr(base, table)))

"""What jobs move and keep: lines cross the network once, and streams drop old versions."""

from ledgerflow.feeds import TRANSACTIONS
from ledgerflow.operators.audit import exact_duplicates
from ledgerflow.operators.classify import classify_lines
from ledgerflow.operators.conform import latest_transaction_lines
from ledgerflow.operators.history import status_transition_times
from ledgerflow.operators.signals import bucket_summaries, neighbourhoods
from ledgerflow.plans import replay
from ledgerflow.session import prepare
from ledgerflow.sources.bronze import to_bronze
from ledgerflow.sources.tables import Warehouse


def test_version_history_shuffles_its_lines_once(spark):
    lines = to_bronze(spark.createDataFrame([], TRANSACTIONS.landed_schema), TRANSACTIONS)
    spec = replay.transaction_spec()
    history = replay.conformed_history(replay.version_history(spec.prepare(lines), spec.keys, spec.rank), spec)
    plan = history.groupBy("transaction_id").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_streamed_tables_keep_one_superseded_version(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for rows in (1, 2, 3):
        warehouse.replace(spark.range(rows), "gold", "versions")
    assert warehouse.drop_superseded("gold", "versions", keep=1) == []
    assert sorted(path.name for path in (tmp_path / "gold/versions").iterdir()) == ["v00000002", "v00000003"]
    assert warehouse.read("gold", "versions").count() == 3


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _lines(spark, *rows):
    """Landed transaction lines with these ids, files and loads, made up for the test."""
    columns = ("transaction_id", "source_file", "batch_id")
    return spark.createDataFrame([dict(zip(columns, row)) for row in rows], TRANSACTIONS.landed_schema)


def test_only_repeated_lines_are_shuffled_in_full(spark):
    found = exact_duplicates(_lines(spark, ("t1", "a", "1"), ("t1", "a", "2"), ("t1", "a", "2"), (None, "a", "1"), (None, "a", "1"), ("a", None, "1")))
    assert _plan(found).count("BroadcastHashJoin") == 1
    assert {(row.transaction_id, row.source_file, row.copies, row.loads) for row in found.collect()} == {("t1", "a", 3, 2), (None, "a", 2, 1)}


def test_stages_of_a_transaction_share_one_shuffle(spark):
    times = status_transition_times(to_bronze(_lines(spark), TRANSACTIONS))
    # By transaction, and by pair of statuses.
    assert _plan(times).count("Exchange hashpartitioning") == 2


def test_shuffles_start_with_enough_partitions(spark):
    assert int(prepare(spark).conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) == 200


def test_versions_are_numbered_as_loads_see_them(spark):
    # "t1" lands again in load 2 and has a later file in load 3.
    lines = to_bronze(_lines(spark, ("t1", "a", "1"), ("t1", "a", "1"), ("t1", "", "2"), ("t1", "b", "3"), ("t2", "a", "3")), TRANSACTIONS)
    spec = replay.transaction_spec()
    history = replay.numbered_versions(replay.version_history(spec.prepare(lines), spec.keys, spec.rank))
    found = replay.conformed_history(history, spec).select("transaction_id", "batch_id", "version").collect()
    assert sorted(map(tuple, found)) == [("t1", "1", 1), ("t1", "2", 1), ("t1", "3", 2), ("t2", "3", 1)]


def test_many_accounts_do_not_shuffle_whole_lines_again(spark):
    # Made up for the test: a transaction with two versions, one without an id, and one of an unknown account.
    columns = ("transaction_id", "account_id", "updated_at", "transaction_timestamp", "amount", "currency")
    rows = [("t1", "a1", "2026-01-01T00:00:00Z"), ("t1", "a2", "2026-01-02T00:00:00Z"), (None, "a1", "2026-01-01T00:00:00Z"), ("", "a2", None), ("t2", None, None), ("t3", "a9", None)]
    landed = spark.createDataFrame([dict(zip(columns, (*row, "2026-01-01T00:00:00Z", "5.00", "USD"))) for row in rows], TRANSACTIONS.landed_schema)
    accounts = spark.createDataFrame([("a1", "c1", "USD"), ("a2", "c2", "EUR"), (None, "c3", "USD")], "account_id string, customer_id string, account_currency string")
    rates = spark.createDataFrame([], "rate_date date, base_currency string, quote_currency string, exchange_rate decimal(18,8)")
    lines = latest_transaction_lines(to_bronze(landed, TRANSACTIONS))
    few, many = classify_lines(lines, accounts, rates), classify_lines(lines, accounts, rates, broadcast=0)
    found = {row.transaction_id: row for row in many.collect()}
    assert found == {row.transaction_id: row for row in few.collect()}
    assert {key: row.customer_id for key, row in found.items()} == {"t1": "c2", None: "c1", "": "c2", "t2": None, "t3": None}
    assert "ReusedExchange" in _plan(many)


def test_only_feed_text_of_latest_versions_is_shuffled(spark):
    lines = latest_transaction_lines(to_bronze(_lines(spark, ("t1", "a", "1")), TRANSACTIONS))
    above, _, below = _plan(lines).partition("Exchange hashpartitioning")
    assert "record_updated_at" in above and "record_updated_at" not in below


def test_channel_bands_share_one_shuffle_by_customer(spark):
    points = spark.createDataFrame(
        [("c1", "CARD", 5, 0), ("c1", "APP", 15, 1), ("c1", "CARD", 35, 3)], "customer_id string, channel string, __sec bigint, __bucket bigint"
    )
    bands = neighbourhoods(bucket_summaries(points))
    # Purchases are added up by channel, then all comparisons are made per customer.
    assert _plan(bands).count("Exchange hashpartitioning") == 2
    found = {row["__bucket"]: (row["__prev"] and row["__prev"]["__last1"], row["__next"] and row["__next"]["__first1"]) for row in bands.collect()}
    assert found == {0: (None, 15), 1: (5, None), 3: (None, None)}

"""Runnable jobs over a folder of landed wallet tables.

Each job takes a SparkSession and the folder holding the landed-lines
tables (``wallet_customers``, ``wallet_accounts``, ``fx_rate_feed``,
``wallet_transactions``, as Parquet) and returns a DataFrame.  Jobs that
publish a table return what was written.  Those that take a ``warehouse``, a
folder on shared storage, keep their tables there and add to what earlier runs
left; without one they write below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import gold
from ledgerflow.plans.rebuild import Layers, from_root
from ledgerflow.session import fresh_dir
from ledgerflow.sources.tables import Warehouse


def _warehouse(spark: SparkSession, label: str, warehouse: str | None = None) -> Warehouse:
    """The tables below ``warehouse``, or below a new folder where none is given."""
    wh = Warehouse(spark, warehouse or fresh_dir(spark, label))
    wh.ensure_layers()
    return wh


def _publish(spark: SparkSession, df: DataFrame, layer: str, name: str, warehouse: str | None = None) -> DataFrame:
    wh = _warehouse(spark, name, warehouse)
    wh.replace(df, layer, name)
    return wh.read(layer, name)


def _classified_store(spark: SparkSession, layers: Layers, warehouse: str | None = None) -> tuple[Warehouse, DataFrame]:
    """Classify once, store it, and return the stored copy for every output."""
    wh = _warehouse(spark, "classified", warehouse)
    wh.replace(layers.classified, "silver", "classified_transactions")
    return wh, wh.read("silver", "classified_transactions")


# ---------------------------------------------------------------- silver --
def silver_customers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Current conformed row of each customer, replacing the silver table."""
    return _publish(spark, from_root(spark, root).silver_customers, "silver", "silver_customers", warehouse)


def silver_accounts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Current conformed row of each account, replacing the silver table."""
    return _publish(spark, from_root(spark, root).silver_accounts, "silver", "silver_accounts", warehouse)


def silver_fx_rates(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """One current rate per date and currency pair, replacing the silver table."""
    return _publish(spark, from_root(spark, root).silver_fx_rates, "silver", "silver_fx_rates", warehouse)


def latest_transaction_versions(spark: SparkSession, root: str) -> DataFrame:
    """Latest conformed version of each transaction, before validation."""
    return from_root(spark, root).latest_transactions


def classified_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Each latest version with account, USD rate and amount, and its first failing rule."""
    from ledgerflow.operators.classify import CLASSIFIED_COLUMNS

    return from_root(spark, root).classified.select(*CLASSIFIED_COLUMNS)


def silver_transactions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Accepted transactions; the quarantine is written from the same classification."""
    from ledgerflow.operators import classify as cl

    wh, classified = _classified_store(spark, from_root(spark, root), warehouse)
    wh.replace_many(
        [
            (cl.accepted(classified), "silver", "silver_transactions"),
            (cl.rejected(classified), "silver", "silver_transactions_rejected"),
        ]
    )
    return wh.read("silver", "silver_transactions")


def silver_transactions_rejected(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Quarantined latest versions with their rejection reason, rebuilt each run."""
    from ledgerflow.operators import classify as cl

    wh, classified = _classified_store(spark, from_root(spark, root), warehouse)
    wh.replace(cl.rejected(classified), "silver", "silver_transactions_rejected")
    return wh.read("silver", "silver_transactions_rejected")


def unaccounted_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Latest versions neither accepted nor quarantined: no rule fails but no USD amount results."""
    return from_root(spark, root).unaccounted_transactions


# ------------------------------------------------------------------ gold --
def fact_transactions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The transaction fact table with the platform fee, replacing the gold table."""
    return _publish(spark, from_root(spark, root).fact_transactions, "gold", "gold_fact_transactions", warehouse)


def daily_customer_spend(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Settled spend per day and customer, replacing the gold table."""
    return _publish(spark, from_root(spark, root).daily_customer_spend, "gold", "gold_daily_customer_spend", warehouse)


def monthly_revenue(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Settled volume and fee revenue per month, replacing the gold table."""
    return _publish(spark, from_root(spark, root).monthly_revenue, "gold", "gold_monthly_revenue", warehouse)


def _stored_fact(spark: SparkSession, layers: Layers, warehouse: str | None = None) -> tuple[Warehouse, DataFrame]:
    """Publish the fact table once and return its stored copy for the marts."""
    wh = _warehouse(spark, "gold", warehouse)
    wh.replace(layers.fact_transactions, "gold", "gold_fact_transactions")
    return wh, wh.read("gold", "gold_fact_transactions")


def suspicious_activity_signals(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Large, international and multi-channel signals, replacing the gold table.

    The signals read the fact table twice (summaries and the rows), so they
    are computed from the published fact rather than from its plan.
    """
    from ledgerflow.operators.signals import risk_signals

    layers = from_root(spark, root)
    wh, fact = _stored_fact(spark, layers, warehouse)
    wh.replace(risk_signals(fact, layers.policy), "gold", "gold_suspicious_activity_signals")
    return wh.read("gold", "gold_suspicious_activity_signals")


def spend_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily spend mart, newest date first, then highest spend."""
    return gold.spend_report(from_root(spark, root).daily_customer_spend)


def revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """The monthly revenue mart, newest month first."""
    return gold.revenue_report(from_root(spark, root).monthly_revenue)


def signal_report(spark: SparkSession, root: str) -> DataFrame:
    """The signals, newest date first, then customer and signal type."""
    return gold.signal_report(suspicious_activity_signals(spark, root))


# --------------------------------------------------------------- history --
def customer_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The customer dimension with its history, one row per period, replacing the gold table."""
    from ledgerflow.feeds import CUSTOMERS
    from ledgerflow.operators import history

    return _publish(spark, history.customer_history(from_root(spark, root).bronze(CUSTOMERS)), "gold", "gold_customer_history", warehouse)


def transactions_with_status_at_event(spark: SparkSession, root: str) -> DataFrame:
    """Accepted transactions with the account status, customer status and country in force when they happened."""
    from ledgerflow.feeds import ACCOUNTS, CUSTOMERS
    from ledgerflow.operators import history
    from ledgerflow.session import stored

    layers = from_root(spark, root)
    accounts = stored(history.account_states(layers.bronze(ACCOUNTS)), "account_states")
    customers = stored(history.customer_states(layers.bronze(CUSTOMERS)), "customer_states")
    return history.transactions_with_status_at_event(layers.fact_transactions, accounts, customers)


def status_transition_times(spark: SparkSession, root: str) -> DataFrame:
    """How transactions move between statuses, how long each move takes, and where they end."""
    from ledgerflow.feeds import TRANSACTIONS
    from ledgerflow.operators import history

    return history.status_transition_times(from_root(spark, root).bronze(TRANSACTIONS))


def repeated_charges(spark: SparkSession, root: str) -> DataFrame:
    """Settled purchases that may have been charged twice within 24 hours."""
    from ledgerflow.operators import history

    return history.repeated_charges(_stored_fact(spark, from_root(spark, root))[1])


# ---------------------------------------------------------------- bronze --
def _ingest_one(spark: SparkSession, root: str, feed_name: str, warehouse: str | None = None) -> DataFrame:
    from ledgerflow.feeds import FEEDS
    from ledgerflow.session import prepare
    from ledgerflow.sources.ingest import bronze_table, ingest_feed
    from ledgerflow.sources.landed import read_landed

    import logging

    prepare(spark)
    feed = FEEDS[feed_name]
    wh = _warehouse(spark, "bronze", warehouse)
    rows = ingest_feed(wh, read_landed(spark, root, feed), feed)
    logging.getLogger("ledgerflow.ingest").info("landed %d %s rows into %s", rows, feed.name, bronze_table(feed))
    return wh.read("bronze", bronze_table(feed))


def ingest_customers_bronze(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append every landed customer line to bronze with lineage and JSON payload."""
    return _ingest_one(spark, root, "customers", warehouse)


def ingest_accounts_bronze(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append every landed account line to bronze with lineage and JSON payload."""
    return _ingest_one(spark, root, "accounts", warehouse)


def ingest_fx_rates_bronze(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append every landed rate line to bronze with lineage and JSON payload."""
    return _ingest_one(spark, root, "fx_rates", warehouse)


def ingest_transactions_bronze(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append every landed transaction line to bronze with lineage and JSON payload."""
    return _ingest_one(spark, root, "transactions", warehouse)


def ingest_feed_row_counts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Land all four feeds in one run and report the rows appended per feed."""
    from ledgerflow.plans.rebuild import read_feeds
    from ledgerflow.session import prepare
    from ledgerflow.sources.ingest import ingest_feeds

    prepare(spark)
    counts = ingest_feeds(_warehouse(spark, "bronze", warehouse), read_feeds(spark, root))
    return counts


def ingest_new_files_only(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Land transaction files incrementally: each source file once, with the first load that offered it.

    Loads arrive in two runs (the first half of the loads, then all of
    them) followed by a rerun, which must add nothing.
    """
    from pyspark.sql import functions as F

    from ledgerflow.feeds import TRANSACTIONS
    from ledgerflow.session import prepare
    from ledgerflow.sources.ingest import land_new_files, read_landed_runs
    from ledgerflow.sources.landed import read_landed

    prepare(spark)
    landed = read_landed(spark, root, TRANSACTIONS)
    loads = [r.batch_id for r in landed.select("batch_id").distinct().orderBy("batch_id").collect()]
    middle = loads[len(loads) // 2] if loads else ""
    wh = _warehouse(spark, "bronze", warehouse)
    land_new_files(wh, landed.where(F.col("batch_id") <= F.lit(middle)), TRANSACTIONS)
    land_new_files(wh, landed, TRANSACTIONS)
    land_new_files(wh, landed, TRANSACTIONS)
    return read_landed_runs(wh, TRANSACTIONS)


# ----------------------------------------------------------------- audits --
def raw_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Transaction lines landed more than once, with copy and load counts."""
    from ledgerflow.feeds import TRANSACTIONS
    from ledgerflow.operators.audit import exact_duplicates
    from ledgerflow.session import prepare
    from ledgerflow.sources.landed import read_landed

    prepare(spark)
    return exact_duplicates(read_landed(spark, root, TRANSACTIONS), TRANSACTIONS)


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and load: rows, distinct keys, and keys whose current version came from it."""
    from functools import reduce

    from ledgerflow.feeds import ACCOUNTS, CUSTOMERS, FX_RATES, TRANSACTIONS
    from ledgerflow.operators.audit import load_reconciliation

    layers = from_root(spark, root)
    current = {
        "customers": layers.silver_customers,
        "accounts": layers.silver_accounts,
        "fx_rates": layers.silver_fx_rates,
        "transactions": layers.latest_transactions,
    }
    parts = [
        load_reconciliation(layers.landed[f.name], current[f.name], f) for f in (CUSTOMERS, ACCOUNTS, FX_RATES, TRANSACTIONS)
    ]
    return reduce(DataFrame.unionByName, parts)


def fx_rate_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Rate keys landed with different rates: first and final rate, and whether a later load changed it."""
    from ledgerflow.feeds import FX_RATES
    from ledgerflow.operators.audit import rate_corrections

    layers = from_root(spark, root)
    return rate_corrections(layers.bronze(FX_RATES))


# --------------------------------------------------------------- quality --
def _published_tables(spark: SparkSession, root: str, warehouse: str | None = None) -> tuple[Warehouse, dict[str, DataFrame]]:
    """Publish silver and gold once and return the stored tables by short name."""
    from ledgerflow.operators import classify as cl
    from ledgerflow.operators import gold as g
    from ledgerflow.operators.signals import risk_signals

    layers = from_root(spark, root)
    wh = _warehouse(spark, "published", warehouse)
    wh.replace_many(
        [
            (layers.classified, "silver", "classified_transactions"),
            (layers.silver_customers, "silver", "silver_customers"),
            (layers.silver_accounts, "silver", "silver_accounts"),
            (layers.silver_fx_rates, "silver", "silver_fx_rates"),
        ]
    )
    classified = wh.read("silver", "classified_transactions")
    wh.replace_many(
        [
            (cl.accepted(classified), "silver", "silver_transactions"),
            (cl.rejected(classified), "silver", "silver_transactions_rejected"),
        ]
    )
    wh.replace(g.transaction_fact(wh.read("silver", "silver_transactions")), "gold", "gold_fact_transactions")
    fact = wh.read("gold", "gold_fact_transactions")
    wh.replace_many(
        [
            (g.daily_customer_spend(fact), "gold", "gold_daily_customer_spend"),
            (g.monthly_revenue(fact), "gold", "gold_monthly_revenue"),
            (risk_signals(fact), "gold", "gold_suspicious_activity_signals"),
        ]
    )
    tables = {
        "customers": wh.read("silver", "silver_customers"),
        "accounts": wh.read("silver", "silver_accounts"),
        "fx_rates": wh.read("silver", "silver_fx_rates"),
        "transactions": wh.read("silver", "silver_transactions"),
        "rejected": wh.read("silver", "silver_transactions_rejected"),
        "fact": fact,
        "daily_spend": wh.read("gold", "gold_daily_customer_spend"),
        "monthly_revenue": wh.read("gold", "gold_monthly_revenue"),
        "signals": wh.read("gold", "gold_suspicious_activity_signals"),
    }
    return wh, tables


def _keep_results(wh: Warehouse, results: DataFrame) -> DataFrame:
    """Add check results to the stored ones; return those of this run."""
    from uuid import uuid4

    from pyspark.sql import functions as F

    from ledgerflow.plans.nightly import QUALITY_TABLE

    run = f"suite-{uuid4().hex}"
    wh.append(results.withColumn("batch_id", F.lit(run)), "gold", QUALITY_TABLE, run)
    return wh.read("gold", QUALITY_TABLE).where(F.col("batch_id") == run).drop("batch_id")


def quality_suite_results(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Run the 30 configured checks on the published tables and store the results.

    Failing checks are reported in the stored rows; :func:`ledgerflow.operators.quality.enforce`
    turns them into an error for callers that must stop.
    """
    import logging

    from pyspark.sql import functions as F

    from ledgerflow.operators.quality import STANDARD_SUITE, run_checks

    wh, tables = _published_tables(spark, root, warehouse)
    results = _keep_results(wh, run_checks(tables, STANDARD_SUITE))
    failed = [f"{r.check_kind}({r.table_name}.{r.column_name})={r.failures}" for r in results.where(~F.col("passed")).collect()]
    if failed:
        logging.getLogger("ledgerflow.quality").warning("quality checks failed: %s", ", ".join(failed))
    return results


def extended_quality_checks(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Supported currency codes, non-negative rates and creation not after update."""
    from ledgerflow.operators.quality import EXTENDED_SUITE, run_checks

    layers = from_root(spark, root)
    tables = {
        "silver_transactions": layers.silver_transactions,
        "silver_accounts": layers.silver_accounts,
        "silver_fx_rates": layers.silver_fx_rates,
        "silver_customers": layers.silver_customers,
    }
    return _keep_results(_warehouse(spark, "quality", warehouse), run_checks(tables, EXTENDED_SUITE))


# -------------------------------------------------------------- analytics --
def daily_transaction_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily accepted transactions, settled ones, settled USD volume and customers."""
    from ledgerflow.operators import analytics as a

    return a.daily_transaction_volume(from_root(spark, root).fact_transactions)


def top_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten most active customers by accepted transactions."""
    from ledgerflow.operators import analytics as a

    return a.top_active_customers(from_root(spark, root).fact_transactions, 10)


def international_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of settled purchases that were international."""
    from ledgerflow.operators import analytics as a

    return a.international_share_monthly(from_root(spark, root).fact_transactions)


def failure_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily failed and rejected latest versions, as counts and rates."""
    from ledgerflow.operators import analytics as a

    return a.failure_rate_daily(from_root(spark, root).classified)


def monthly_revenue_by_channel_currency(spark: SparkSession, root: str) -> DataFrame:
    """Monthly settled volume and fee revenue by channel and currency."""
    from ledgerflow.operators import analytics as a

    return a.monthly_revenue_by_channel_currency(from_root(spark, root).fact_transactions)


def spend_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    """Settled USD volume per month and customer country."""
    from ledgerflow.operators import analytics as a

    layers = from_root(spark, root)
    return a.spend_by_country_month(layers.fact_transactions, layers.silver_customers)


def account_customer_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Accepted transactions of customers with no record or not ACTIVE."""
    from ledgerflow.operators import analytics as a

    layers = from_root(spark, root)
    return a.account_customer_mismatch(layers.fact_transactions, layers.stored_customers)


def busy_customer_signal_load(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and day: settled purchases, channels and multi-channel signals."""
    from ledgerflow.operators import analytics as a

    from ledgerflow.operators.signals import risk_signals

    layers = from_root(spark, root)
    _, fact = _stored_fact(spark, layers)
    return a.busy_customer_signal_load(fact, risk_signals(fact, layers.policy))


def customer_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Risk signals per customer with settled purchase volume, for case review."""
    from ledgerflow.operators import analytics as a

    from ledgerflow.operators.signals import risk_signals

    layers = from_root(spark, root)
    _, fact = _stored_fact(spark, layers)
    return a.customer_risk_summary(fact, risk_signals(fact, layers.policy))


def frozen_account_activity(spark: SparkSession, root: str) -> DataFrame:
    """Accepted activity on frozen or closed accounts since their last change."""
    from ledgerflow.operators import analytics as a

    layers = from_root(spark, root)
    return a.frozen_account_activity(layers.fact_transactions, layers.stored_accounts)


def daily_active_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active customers per day from HLL sketches."""
    from ledgerflow.operators import analytics as a

    return a.daily_active_customers_approx(from_root(spark, root).fact_transactions)


def amount_quantiles_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of accepted amounts per currency."""
    from ledgerflow.operators import analytics as a

    return a.amount_quantiles_by_currency(from_root(spark, root).silver_transactions)


def heavy_hitter_accounts_approx(spark: SparkSession, root: str) -> DataFrame:
    """Accounts carrying at least one percent of all landed transaction versions."""
    from ledgerflow.operators import analytics as a

    return a.heavy_hitter_accounts(from_root(spark, root).landed["transactions"])


def monthly_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next month's settled volume and fee revenue from the monthly trend."""
    from ledgerflow.operators import analytics as a

    return a.monthly_revenue_forecast(from_root(spark, root).monthly_revenue)


def spend_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each customer-day of settled spend scored against the customer's earlier days."""
    from ledgerflow.operators import analytics as a

    return a.spend_anomaly_scores(from_root(spark, root).daily_customer_spend)


# The clock instant the future-dated report compares against.
FUTURE_CLOCK = "2026-05-01T00:00:00"


def future_dated_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Latest versions stamped after the report clock, with seconds ahead."""
    import datetime as dt

    from ledgerflow.operators import analytics as a

    now = dt.datetime.fromisoformat(FUTURE_CLOCK)
    return a.future_dated(from_root(spark, root).latest_transactions, now)


def rejection_reason_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined transactions per transaction date and reason."""
    from ledgerflow.operators import analytics as a

    return a.rejection_reason_daily_counts(from_root(spark, root).silver_transactions_rejected)


def fx_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Currency and date pairs used by transactions that have no USD rate."""
    from ledgerflow.operators import analytics as a

    layers = from_root(spark, root)
    return a.fx_rate_gaps(layers.latest_transactions, layers.stored_fx_rates)


def transactions_in_quote_currency(spark: SparkSession, root: str) -> DataFrame:
    """Latest amounts converted into USD after normalising currency codes."""
    from ledgerflow.feeds import TRANSACTIONS
    from ledgerflow.operators import analytics as a
    from ledgerflow.operators.conform import latest_transaction_rows

    layers = from_root(spark, root)
    rows = latest_transaction_rows(layers.bronze(TRANSACTIONS))
    return a.transactions_in_quote_currency(rows, layers.stored_fx_rates, "USD")


def currency_code_audit(spark: SparkSession, root: str) -> DataFrame:
    """Normalised currency codes of latest versions: use, support and raw spellings."""
    from ledgerflow.feeds import TRANSACTIONS
    from ledgerflow.operators import analytics as a
    from ledgerflow.operators.conform import latest_transaction_rows

    layers = from_root(spark, root)
    return a.currency_code_audit(latest_transaction_rows(layers.bronze(TRANSACTIONS)))


# ----------------------------------------------------------- incremental --
def _entity_rows(layers: Layers, name: str) -> DataFrame:
    """Bronze lines of one entity feed."""
    from ledgerflow.feeds import FEEDS

    return layers.bronze(FEEDS[name])


def _spec(name: str):
    from ledgerflow.plans import replay

    return {"customers": replay.customer_spec, "accounts": replay.account_spec, "fx_rates": replay.rate_spec}[name]()


def _catch_up(wh: Warehouse, table: str, final: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Upsert the rows the pending loads leave into the stored table (created if absent)."""
    from ledgerflow.plans.incremental import merge

    merge(wh, final, "silver", table, list(keys))
    return wh.read("silver", table)


def _refresh_entity(spark: SparkSession, root: str, name: str, table: str, warehouse: str | None = None) -> DataFrame:
    """Catch a silver entity table up with every landed load, as load-by-load upserts would.

    The replay computes, in one pass, the row each key holds after the last
    load; those rows are then upserted into the stored table.
    """
    from ledgerflow.plans import replay

    layers = from_root(spark, root)
    spec = _spec(name)
    final = replay.entity_final(replay.entity_changes(_entity_rows(layers, name), spec), spec)
    return _catch_up(_warehouse(spark, table, warehouse), table, final, spec.out_keys)


def refresh_customers_incremental(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Silver customers after every load upserted in turn above the high-water mark."""
    return _refresh_entity(spark, root, "customers", "silver_customers", warehouse)


def refresh_accounts_incremental(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Silver accounts after every load upserted in turn above the high-water mark."""
    return _refresh_entity(spark, root, "accounts", "silver_accounts", warehouse)


def refresh_fx_rates_incremental(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Silver rates after every load upserted in turn from the newest stored rate date."""
    return _refresh_entity(spark, root, "fx_rates", "silver_fx_rates", warehouse)


def entity_high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """The mark each incremental load of customers, accounts and rates filtered on."""
    from functools import reduce

    from pyspark.sql import functions as F

    from ledgerflow.plans import replay

    layers = from_root(spark, root)
    parts = []
    for name in ("customers", "accounts", "fx_rates"):
        spec = _spec(name)
        marks = replay.entity_marks(_entity_rows(layers, name), spec)
        parts.append(marks.select(F.lit(name).alias("entity"), "batch_id", "mark"))
    return reduce(DataFrame.unionByName, parts)


def late_records_skipped_by_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Entity keys whose incrementally stored row differs from a full rebuild."""
    from functools import reduce

    from ledgerflow.plans import replay

    layers = from_root(spark, root)
    rebuilt = {"customers": layers.silver_customers, "accounts": layers.silver_accounts, "fx_rates": layers.silver_fx_rates}
    parts = []
    for name in ("customers", "accounts", "fx_rates"):
        spec = _spec(name)
        stored = replay.entity_final(replay.entity_changes(_entity_rows(layers, name), spec), spec)
        parts.append(replay.skipped_by_mark(rebuilt[name], stored, spec))
    return reduce(DataFrame.unionByName, parts)


def _pieces(layers: Layers, incremental: bool = True) -> DataFrame:
    from ledgerflow.feeds import TRANSACTIONS
    from ledgerflow.operators import conform
    from ledgerflow.plans import replay

    accounts = replay.entity_changes(_entity_rows(layers, "accounts"), _spec("accounts"), use_mark=incremental)
    rates = replay.entity_changes(_entity_rows(layers, "fx_rates"), _spec("fx_rates"), use_mark=incremental)
    return replay.transaction_pieces(layers.bronze(TRANSACTIONS), accounts, rates, layers.policy)


def refresh_transactions_incremental(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Accepted transactions after every load upserted in turn: late new keys load,
    stale replays change nothing, stored rows are never deleted."""
    from ledgerflow.operators import classify as cl
    from ledgerflow.plans import replay
    from ledgerflow.session import stored

    layers = from_root(spark, root)
    wh = _warehouse(spark, "incremental", warehouse)
    finals = []
    for name, table in (("accounts", "silver_accounts"), ("fx_rates", "silver_fx_rates")):
        spec = _spec(name)
        finals.append((replay.entity_final(replay.entity_changes(_entity_rows(layers, name), spec), spec), "silver", table))
    wh.replace_many(finals)
    # Both tables are cut from the pieces that either of them takes, computed once.
    pieces = stored(_pieces(layers).where("is_stored or (end is null and rejection_reason is not null)"), "transaction_pieces")
    wh.replace(cl.rejected(replay.pieces_at_end(pieces)), "silver", "silver_transactions_rejected")
    return _catch_up(wh, "silver_transactions", replay.incremental_transactions(pieces), ("transaction_id",))


def quarantine_releases(spark: SparkSession, root: str) -> DataFrame:
    """Transactions leaving quarantine in a later load without a new version."""
    from ledgerflow.plans import replay

    layers = from_root(spark, root)
    pieces = _pieces(layers)
    loads = replay.load_ids(layers.landed["transactions"], layers.landed["accounts"], layers.landed["fx_rates"])
    return replay.quarantine_releases(pieces, loads)


def incremental_rebuild_drift(spark: SparkSession, root: str) -> DataFrame:
    """Where load-by-load accepted transactions differ from a full rebuild."""
    from ledgerflow.plans import replay

    layers = from_root(spark, root)
    return replay.drift(replay.incremental_transactions(_pieces(layers)), layers.classified)


def monthly_revenue_as_of_batch(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue as a full rebuild would have published it after each load."""
    from ledgerflow.plans import replay

    layers = from_root(spark, root)
    pieces = _pieces(layers, incremental=False)
    loads = replay.load_ids(layers.landed["transactions"], layers.landed["accounts"], layers.landed["fx_rates"])
    return replay.monthly_revenue_as_of(pieces, loads, layers.policy)


# The load after which the stored transactions table is compared with later feed lines.
TARGET_CUTOFF_LOAD = "batch_20260215"


def versions_newer_than_target(spark: SparkSession, root: str) -> DataFrame:
    """Incoming versions after a cut-off load that are new keys or strictly newer than the stored table.

    The stored table is the accepted transactions rebuilt from loads up to the
    cut-off; the incoming versions are the latest of each transaction among
    the later loads.  Both slices are batch filters pushed into the scans.
    """
    from pyspark.sql import functions as F

    from ledgerflow.plans.incremental import newer_than_target
    from ledgerflow.plans.rebuild import read_feeds

    target = from_root(spark, root, batch_id=TARGET_CUTOFF_LOAD).silver_transactions
    later = {k: v.where(F.col("batch_id") > F.lit(TARGET_CUTOFF_LOAD)) for k, v in read_feeds(spark, root).items()}
    incoming = Layers(later).latest_transactions
    kept = newer_than_target(incoming, target)
    return kept.select("transaction_id", "record_updated_at", "ingested_at", "source_file", "is_new_key")


# ------------------------------------------------------------ whole job --
def nightly_batch_run(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every landed load through ingest, entities, transactions, fact, marts and checks.

    All pending loads are caught up in one backfill that leaves the tables a
    load-after-load run would; quality failures are stored, not raised.
    Returns the row count of every published table.
    """
    from ledgerflow.plans import nightly
    from ledgerflow.plans.rebuild import read_feeds

    wh = _warehouse(spark, "nightly", warehouse)
    nightly.backfill(spark, wh, read_feeds(spark, root), strict=False)
    return nightly.table_counts(wh)


def stored_table_changes_by_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """What each daily load added, changed and removed in every stored silver table.

    Pending loads are caught up as in :func:`nightly_batch_run`; what they did
    is kept in the warehouse and not touched by later runs.
    """
    from ledgerflow.plans import nightly
    from ledgerflow.plans.rebuild import read_feeds

    wh = _warehouse(spark, "changes", warehouse)
    nightly.backfill(spark, wh, read_feeds(spark, root), strict=False)
    return wh.read("silver", nightly.CHANGES_TABLE).select("batch_id", "table_name", "rows_added", "rows_changed", "rows_removed", "row_count")


# Loads up to this one are landed by the ingest jobs before the nightly job takes over.
TAKEOVER_AFTER = "batch_20260215"


def continue_existing_warehouse(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Continue a history that ingest jobs landed with the nightly job; list every table it then offers by name."""
    from pyspark.sql import functions as F

    from ledgerflow.feeds import FEEDS
    from ledgerflow.plans import nightly
    from ledgerflow.plans.rebuild import read_feeds
    from ledgerflow.sources.ingest import bronze_table, ingest_feeds

    wh = _warehouse(spark, "continued", warehouse)
    feeds = read_feeds(spark, root)
    if not wh.exists("bronze", bronze_table(FEEDS["transactions"])):
        ingest_feeds(wh, {name: lines.where(F.col("batch_id") <= TAKEOVER_AFTER) for name, lines in feeds.items()})
    nightly.backfill(spark, wh, {name: lines.where(F.col("batch_id") > TAKEOVER_AFTER) for name, lines in feeds.items()})
    names = [*(("bronze", bronze_table(feed)) for feed in FEEDS.values()), *nightly.PUBLISHED]
    return spark.createDataFrame([(layer, name, spark.table(f"{layer}.{name}").count()) for layer, name in names], "schema_name string, table_name string, row_count bigint")


# The customers of the privacy request that is served when none are given.
ERASURE_REQUEST = ("C000000000001", "C000000000003", "C990000000001")


def erase_customer_data(spark: SparkSession, root: str, warehouse: str | None = None, customers: tuple[str, ...] = ERASURE_REQUEST) -> DataFrame:
    """The stored customer history after the personal data of some customers has been erased everywhere.

    A warehouse without a customer history gets one first.
    """
    import logging

    from ledgerflow.feeds import CUSTOMERS
    from ledgerflow.operators.conform import conform_customers
    from ledgerflow.plans.erasure import erase_customers
    from ledgerflow.sources.ingest import bronze_table

    wh = _warehouse(spark, "erasure", warehouse)
    table = bronze_table(CUSTOMERS)
    if not wh.exists("bronze", table):
        _ingest_one(spark, root, "customers", wh.root)
        wh.replace(conform_customers(wh.read("bronze", table)), "silver", "silver_customers")
    if left := erase_customers(wh, customers):
        logging.getLogger("ledgerflow.erasure").warning("delete these superseded folders to complete the erasure: %s", ", ".join(left))
    return wh.read("bronze", table)


def schema_evolution_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert accounts into a silver table stored under an older model.

    The table is first built from the earlier half of the loads by an older
    model (no ``account_status``, ``opened_at`` kept as text, and a
    since-retired ``legacy_segment`` column); the current model's latest
    versions from all loads are then upserted above the table's mark.  Old
    rows get NULL in the new column, lose the retired one, and have
    ``opened_at`` retyped.
    """
    from pyspark.sql import functions as F

    from ledgerflow.feeds import ACCOUNTS
    from ledgerflow.operators import conform
    from ledgerflow.plans.incremental import at_or_above_mark, upsert

    layers = from_root(spark, root)
    bronze = layers.bronze(ACCOUNTS)
    loads = [r.batch_id for r in bronze.select("batch_id").distinct().orderBy("batch_id").collect()]
    middle = loads[len(loads) // 2] if loads else ""
    older = conform.conform_accounts(bronze.where(F.col("batch_id") <= F.lit(middle)))
    old_model = older.drop("account_status").withColumns(
        {"opened_at": F.date_format("opened_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"), "legacy_segment": F.upper("account_type")}
    )
    wh = _warehouse(spark, "evolution")
    wh.replace(old_model, "silver", "silver_accounts")
    stored = wh.read("silver", "silver_accounts")
    changes = at_or_above_mark(conform.conform_accounts(bronze), stored, "updated_at")
    wh.replace(upsert(stored, changes, ["account_id"]), "silver", "silver_accounts")
    return wh.read("silver", "silver_accounts")


def fee_revenue_by_account_type(spark: SparkSession, root: str) -> DataFrame:
    """Monthly settled volume and fee revenue by the paying account's type."""
    from ledgerflow.operators import analytics as a

    layers = from_root(spark, root)
    return a.fee_revenue_by_account_type(layers.fact_transactions, layers.silver_accounts)


def settlement_lag_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily time from event to settled version of settled purchases."""
    from ledgerflow.operators import analytics as a

    return a.settlement_lag_daily(from_root(spark, root).fact_transactions)


def customer_churn_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of the last month's active customers who made no transaction."""
    from ledgerflow.operators import analytics as a

    return a.customer_churn_monthly(from_root(spark, root).fact_transactions)


def customer_first_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's first accepted transaction and the days from account opening to it."""
    from ledgerflow.operators import analytics as a

    layers = from_root(spark, root)
    return a.customer_first_activity(layers.fact_transactions, layers.silver_accounts)

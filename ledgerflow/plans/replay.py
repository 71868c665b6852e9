"""Load-by-load results computed in one pass (backfill and audit).

Incremental loads run once per load ``k`` over every line landed up to
``k``.  Replaying N loads one after another would cost N jobs that each
re-read the history.  The state after every load can instead be derived
declaratively, because it only changes at a few *change points*:

* the greatest version of a key seen up to load ``k`` changes only at
  loads that carry lines of that key (a running ``max`` of the version
  struct over the key's loads);
* the high-water mark before load ``k`` is the greatest value landed
  before ``k`` (a running ``max`` over the per-load maxima);
* a stored row therefore changes exactly at the change points whose
  version reaches the mark.

Each key's history becomes a short list of intervals ``[start, end)`` of
load ids.  Transactions are enriched by joining their version intervals
with the account and rate state intervals on the key plus an overlap
condition, which yields the *pieces* of time over which a transaction's
classification is constant.  Every derived report (final stored table,
quarantine releases, drift, revenue as of each load) is an aggregation or
window over those pieces; nothing is computed per (key, load) pair.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators import conform
from ledgerflow.operators.classify import rejection_reason
from ledgerflow.functions import cross_currency, to_usd, utc_date
from ledgerflow.policy import DEFAULT_POLICY, EMPTY_MARK, Policy
from ledgerflow.session import stored

# Load id that sorts before every real load; opens the "no state yet" interval.
BEFORE_FIRST_LOAD = ""


@dataclass(frozen=True)
class EntitySpec:
    """How one entity feed is versioned, conformed and marked.

    ``prepare`` turns bronze lines into ranking input (raw fields as
    ``__<field>``, lineage, and the parsed columns the ranking needs);
    ``keys`` and ``rank`` are columns of that input; ``conformed`` builds the
    published columns from it, after a version is chosen.
    """

    name: str
    prepare: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    out_keys: tuple[str, ...]
    rank: tuple[str, ...]
    conformed: Callable[[], list[Column]]
    columns: tuple[str, ...]
    mark: str
    mark_is_date: bool = False


def _raw_rank(parsed: str, fields: Sequence[str]) -> tuple[str, ...]:
    return (parsed, "ingested_at", "source_file", *[f"__{f}" for f in fields])


def customer_spec() -> EntitySpec:
    return EntitySpec(
        "customers", conform.customer_input, ("__customer_id",), ("customer_id",),
        _raw_rank("updated_at", conform.CUSTOMERS.fields), conform.customer_columns, conform.CUSTOMER_COLUMNS, "updated_at",
    )


def account_spec() -> EntitySpec:
    return EntitySpec(
        "accounts", conform.account_input, ("__account_id",), ("account_id",),
        _raw_rank("updated_at", conform.ACCOUNTS.fields), conform.account_columns, conform.ACCOUNT_COLUMNS, "updated_at",
    )


def rate_spec() -> EntitySpec:
    keys = ("rate_date", "base_currency", "quote_currency")
    return EntitySpec(
        "fx_rates", conform.rate_input, keys, keys,
        ("ingested_at", "source_file", "__exchange_rate"),
        conform.rate_columns, conform.RATE_COLUMNS, "rate_date", mark_is_date=True,
    )


def transaction_spec() -> EntitySpec:
    return EntitySpec(
        "transactions", conform.transaction_input, ("__transaction_id",), ("transaction_id",),
        _raw_rank("record_updated_at", conform.TRANSACTIONS.fields), conform.transaction_columns,
        conform.TRANSACTION_COLUMNS, "record_updated_at",
    )


def transaction_version() -> Column:
    """A line of transaction ranking input as one value, the greatest being the latest version."""
    return F.struct(*transaction_spec().rank, "batch_id")


def load_id(first: str) -> Column:
    """The run that sees a line first: its own load's, or the ``first`` run for lines landed before that."""
    return F.greatest(F.col("batch_id"), F.lit(first))


def version_history(prepared: DataFrame, keys: Sequence[str], rank: Sequence[str], first: str = BEFORE_FIRST_LOAD) -> DataFrame:
    """Per key and load carrying it: the greatest version seen up to that load.

    ``prepared`` holds ranking input whose load id is ``batch_id``.  Returns
    ``__k0.., __load, __next, v``: the key's next load (NULL after the last) and
    a struct of every input column, those of ``rank`` first.  Structs compare
    field by field with NULL lowest, which is the version order.

    One shuffle on the key serves all: a running ``max`` over the key's lines
    ordered by load (a range frame, so all lines of a load see the same value),
    of which the last line of each load is kept.  The result stays partitioned
    by the key, and every column crosses the shuffle once.
    """
    names = [f"__k{i}" for i in range(len(keys))]
    lines = prepared.select(
        *[F.col(k).alias(name) for k, name in zip(keys, names)],
        load_id(first).alias("__load"),
        F.struct(*rank, *[c for c in prepared.columns if c not in rank]).alias("__line"),
    )
    by_load = Window.partitionBy(*names).orderBy("__load")
    running = lines.select(
        *names,
        "__load",
        F.lead("__load").over(by_load).alias("__next"),
        F.max("__line").over(by_load.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("v"),
    )
    return running.where(F.col("__next").isNull() | (F.col("__next") != F.col("__load")))


def conformed_history(hist: DataFrame, spec: EntitySpec) -> DataFrame:
    """``version_history`` with each chosen version conformed: ``keys, batch_id, next_batch, v``, and columns added to it."""
    names = [f"__k{i}" for i in range(len(spec.keys))]
    added = [c for c in hist.columns if c not in (*names, "__load", "__next", "v")]
    flat = hist.select(*names, *added, "__load", "__next", "v.*")
    return flat.select(
        *[F.col(f"__k{i}").alias(k) for i, k in enumerate(spec.out_keys)],
        F.col("__load").alias("batch_id"),
        F.col("__next").alias("next_batch"),
        F.struct(*spec.conformed()).alias("v"),
        *added,
    )


def numbered_versions(hist: DataFrame, keys: int = 1) -> DataFrame:
    """Add ``version`` to ``version_history``: two loads of a key have the same number if they saw the same version.

    Later steps compare this number instead of whole rows.
    """
    by_load = Window.partitionBy(*[f"__k{i}" for i in range(keys)]).orderBy("__load")
    fresh = hist.withColumn("__fresh", ~F.col("v").eqNullSafe(F.lag("v").over(by_load)))
    return fresh.withColumn("version", F.count_if("__fresh").over(by_load)).drop("__fresh")


def load_marks(prepared: DataFrame, mark: str, is_date: bool, first: str = BEFORE_FIRST_LOAD) -> DataFrame:
    """The high-water mark each load compares against: the greatest value landed before it.

    One row per load.  The per-load maxima are few (one per load), so the
    running max runs in a single small window.
    """
    floor = F.lit(EMPTY_MARK).cast("timestamp")
    value = F.col(mark).cast("timestamp") if is_date else F.col(mark)
    per_load = prepared.groupBy(load_id(first).alias("batch_id")).agg(F.max(value).alias("__m"))
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_load.select("batch_id", F.greatest(floor, F.coalesce(F.max("__m").over(w), floor)).alias("mark"))


def entity_marks(bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """High-water mark of every load of one entity feed."""
    return load_marks(spec.prepare(bronze), spec.mark, spec.mark_is_date)


def entity_changes(bronze: DataFrame, spec: EntitySpec, use_mark: bool = True, first: str = BEFORE_FIRST_LOAD) -> DataFrame:
    """Loads at which the stored row of each key changed, with the row stored.

    With ``use_mark`` (incremental loads) a key's newest version is stored
    only when its mark column is at least the load's high-water mark; a NULL
    never qualifies.  Without it (full rebuilds) every change point stores.
    Returns ``keys, batch_id, v`` with ``v`` the stored (conformed) version.
    """
    prepared = spec.prepare(bronze)
    hist = conformed_history(version_history(prepared, spec.keys, spec.rank, first), spec).drop("next_batch")
    if not use_mark:
        return hist
    marks = load_marks(prepared, spec.mark, spec.mark_is_date, first)
    value = F.col(f"v.{spec.mark}").cast("timestamp") if spec.mark_is_date else F.col(f"v.{spec.mark}")
    return hist.join(marks, "batch_id").where(value.isNotNull() & (value >= F.col("mark"))).drop("mark")


def entity_final(changes: DataFrame, spec: EntitySpec) -> DataFrame:
    """The stored table after the last load: the last stored row per key."""
    last = changes.groupBy(*[F.col(k) for k in spec.out_keys]).agg(F.max_by("v", "batch_id").alias("v"))
    return last.select(*[F.col(f"v.{c}").alias(c) for c in spec.columns])


def state_intervals(changes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Stored state per key as intervals ``[start, end)`` of loads, led by an empty state.

    ``end`` is NULL for the current state.  The leading interval holds NULL
    columns from before the first stored row.
    """
    cols = [F.col(f"v.{c}").alias(c) for c in columns]
    states = changes.select(*keys, F.col("batch_id").alias("start"), *cols)
    empty = (
        changes.select(*keys).distinct()
        .select(*keys, F.lit(BEFORE_FIRST_LOAD).alias("start"), *[F.lit(None).alias(c) for c in columns])
    )
    typed = empty.select(*keys, "start", *[F.col(c).cast(states.schema[c].dataType) for c in columns])
    both = states.unionByName(typed)
    w = Window.partitionBy(*keys).orderBy("start")
    return both.withColumn("end", F.lead("start").over(w))


def _overlaps(a_start: Column, a_end: Column, b_start: Column, b_end: Column) -> Column:
    return (a_end.isNull() | (b_start < a_end)) & (b_end.isNull() | (a_start < b_end))


def _later(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _earlier_end(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.least(a, b))


def transaction_pieces(
    tx_bronze: DataFrame,
    account_changes: DataFrame,
    rate_changes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    first: str = BEFORE_FIRST_LOAD,
) -> DataFrame:
    """Intervals of loads over which a transaction's latest version and its
    enrichment (stored account, stored USD rate) stay the same, classified.

    Returns one row per piece: ``transaction_id, start, end`` and the columns
    of a classified latest version (``rejection_reason``, ``amount_usd``, ...).
    ``is_stored`` marks the piece that incremental loads leave in the
    accepted-transactions table; ``version`` numbers the transaction's versions.
    """
    spec = transaction_spec()
    hist = conformed_history(numbered_versions(version_history(spec.prepare(tx_bronze), spec.keys, spec.rank, first)), spec)
    tx = hist.select(
        "transaction_id",
        "version",
        F.col("batch_id").alias("start"),
        F.col("next_batch").alias("end"),
        *[F.col(f"v.{c}").alias(c) for c in conform.TRANSACTION_COLUMNS if c != "transaction_id"],
    ).withColumn("transaction_date", utc_date(F.col("transaction_timestamp")))

    # Stored sides have a known size, and the transactions of a busy account can be split.
    accounts = stored(state_intervals(account_changes, ["account_id"], ["customer_id", "account_currency"]), "account_intervals").select(
        F.col("account_id").alias("__a_id"),
        F.col("start").alias("__a_start"),
        F.col("end").alias("__a_end"),
        "customer_id",
        "account_currency",
    )
    with_acct = tx.join(
        accounts,
        (tx["account_id"] == accounts["__a_id"]) & _overlaps(tx["start"], tx["end"], accounts["__a_start"], accounts["__a_end"]),
        "left",
    ).select(
        *[tx[c] for c in tx.columns if c not in ("start", "end")],
        F.coalesce(_later(tx["start"], accounts["__a_start"]), tx["start"]).alias("start"),
        F.when(accounts["__a_id"].isNull(), tx["end"]).otherwise(_earlier_end(tx["end"], accounts["__a_end"])).alias("end"),
        "customer_id",
        "account_currency",
    )

    usd = rate_changes.where(F.col("v.quote_currency") == policy.reporting_currency)
    rates = stored(state_intervals(usd, ["rate_date", "base_currency", "quote_currency"], ["exchange_rate"]), "rate_intervals").select(
        F.col("rate_date").alias("__r_date"),
        F.col("base_currency").alias("__r_base"),
        F.col("start").alias("__r_start"),
        F.col("end").alias("__r_end"),
        "exchange_rate",
    )
    joined = with_acct.join(
        rates,
        (with_acct["transaction_date"] == rates["__r_date"])
        & (with_acct["currency"] == rates["__r_base"])
        & _overlaps(with_acct["start"], with_acct["end"], rates["__r_start"], rates["__r_end"]),
        "left",
    ).select(
        *[with_acct[c] for c in with_acct.columns if c not in ("start", "end")],
        F.coalesce(_later(with_acct["start"], rates["__r_start"]), with_acct["start"]).alias("start"),
        F.when(rates["__r_date"].isNull(), with_acct["end"]).otherwise(_earlier_end(with_acct["end"], rates["__r_end"])).alias("end"),
        "exchange_rate",
    )
    classified = joined.withColumns(
        {
            "amount_usd": to_usd(F.col("amount"), F.col("currency"), F.col("exchange_rate"), policy.reporting_currency),
            "is_international": cross_currency(F.col("currency"), F.col("account_currency")),
        }
    ).withColumn("rejection_reason", rejection_reason(policy))
    return _mark_stored(classified)


def accepted_piece() -> Column:
    return F.col("rejection_reason").isNull() & F.col("amount_usd").isNotNull()


def _mark_stored(pieces: DataFrame) -> DataFrame:
    """Add ``is_stored``: whether incremental upserts leave this piece of its transaction.

    A load's accepted version replaces the stored row unless the stored row
    is the same version (equal non-NULL update time and equal ingest time);
    rows are never deleted.  So the stored row is the first accepted piece
    of the last accepted version, or the last accepted piece when that
    version has no update time.  Pieces are marked while they still lie
    together by transaction, so no reader has to bring them together again.
    """
    w = Window.partitionBy("transaction_id")
    since = F.when(accepted_piece(), F.col("start"))
    last = F.max(F.when(accepted_piece(), F.struct("start", "record_updated_at", "ingested_at"))).over(w)
    same = F.when(F.col("__last.record_updated_at").isNull(), F.col("start") == F.col("__last.start")).otherwise(
        (F.col("record_updated_at") == F.col("__last.record_updated_at")) & (F.col("ingested_at") == F.col("__last.ingested_at"))
    )
    marked = pieces.withColumn("__last", last).withColumn("__since", F.when(same, since))
    # Pieces of a transaction start at different loads, so one at most is the first.
    return marked.withColumn("is_stored", F.col("__since").isNotNull() & (F.col("__since") == F.min("__since").over(w))).drop("__last", "__since")


def incremental_transactions(pieces: DataFrame) -> DataFrame:
    """The accepted-transactions table after the last load of incremental upserts."""
    from ledgerflow.operators.classify import ACCEPTED_COLUMNS

    return pieces.where("is_stored").select(*ACCEPTED_COLUMNS)


def _changes_per_load(states: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Rows added, changed and removed at each load, from what a table held of each key since which load.

    ``states`` has ``keys``, the load ``since`` and ``row``, a struct that is
    null while the table holds no row of the key.
    """
    before = F.lag("row").over(Window.partitionBy(*keys).orderBy("since"))
    marked = states.withColumn("before", before)
    here, there = F.col("row").isNotNull(), F.col("before").isNotNull()
    return marked.groupBy(F.col("since").alias("batch_id")).agg(
        F.lit(table).alias("table_name"),
        F.count_if(here & ~there).alias("rows_added"),
        F.count_if(here & there & ~F.col("row").eqNullSafe(F.col("before"))).alias("rows_changed"),
        F.count_if(~here & there).alias("rows_removed"),
    )


def entity_changes_per_load(changes: DataFrame, spec: EntitySpec, table: str) -> DataFrame:
    """What each load did to a stored entity table."""
    states = changes.select(*spec.out_keys, F.col("batch_id").alias("since"), F.struct(*(f"v.{c}" for c in spec.columns)).alias("row"))
    return _changes_per_load(states, spec.out_keys, table)


def mark_changes(pieces: DataFrame) -> DataFrame:
    """Add what each piece's first load did to the stored accepted transactions and to the quarantine that it rebuilt.

    ``accepted_change`` and ``rejected_change`` are ``added``, ``changed``,
    ``removed`` or NULL.  Rows are compared while they still lie together by
    transaction, so that only counts are left to be gathered afterwards.  A
    row's columns follow from its version and from what accounts and rates add,
    so these few values stand for the row.
    """
    in_order = Window.partitionBy("transaction_id").orderBy("start")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    version = F.when(accepted_piece(), F.struct("record_updated_at", "ingested_at"))
    # An accepted version is stored once; without an update time every load stores it again.
    stores = accepted_piece() & (F.col("record_updated_at").isNull() | ~version.eqNullSafe(F.last(version, ignorenulls=True).over(earlier)))
    placed = pieces.withColumns({
        "__accepted": F.when(stores, F.struct("version", "customer_id", "exchange_rate", "amount_usd", "is_international")),
        "__rejected": F.when(F.col("rejection_reason").isNotNull(), F.struct("version", "rejection_reason")),
    })
    placed = placed.withColumns({
        "__accepted_before": F.last("__accepted", ignorenulls=True).over(earlier),
        "__rejected_before": F.lag("__rejected").over(in_order),
    })

    def change(now: str) -> Column:
        here, before = F.col(now), F.col(f"{now}_before")
        return F.when(here.isNotNull() & before.isNull(), "added").when(here.isNotNull() & (~here.eqNullSafe(before)), "changed")

    removed = F.when(F.col("__rejected").isNull() & F.col("__rejected_before").isNotNull(), "removed")
    return placed.withColumns({"accepted_change": change("__accepted"), "rejected_change": F.coalesce(change("__rejected"), removed)}).drop(
        "__accepted", "__rejected", "__accepted_before", "__rejected_before"
    )


def transaction_changes_per_load(pieces: DataFrame, accepted_table: str, rejected_table: str) -> DataFrame:
    """What each load did to the stored accepted transactions, and to the quarantine, from pieces with their changes marked."""
    done = F.array(
        F.struct(F.lit(accepted_table).alias("table_name"), F.col("accepted_change").alias("__change")),
        F.struct(F.lit(rejected_table).alias("table_name"), F.col("rejected_change").alias("__change")),
    )
    return pieces.select(F.col("start").alias("batch_id"), F.inline(done)).groupBy("batch_id", "table_name").agg(
        *(F.count_if(F.col("__change") == kind).alias(f"rows_{kind}") for kind in ("added", "changed", "removed"))
    )


def with_row_counts(changes: DataFrame, loads: DataFrame, tables: Sequence[str]) -> DataFrame:
    """One row for every load and table, also where nothing changed, with the table's size after the load.

    There are as many rows as loads and tables, however large the tables are.
    """
    grid = loads.select("batch_id", F.explode(F.array(*map(F.lit, tables))).alias("table_name"))
    counts = ("rows_added", "rows_changed", "rows_removed")
    full = grid.join(changes, ["batch_id", "table_name"], "left").select("batch_id", "table_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))
    so_far = Window.partitionBy("table_name").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.withColumn("row_count", F.sum(F.col("rows_added") - F.col("rows_removed")).over(so_far))


def pieces_at_end(pieces: DataFrame) -> DataFrame:
    """The pieces current after the last load (one per transaction)."""
    return pieces.where(F.col("end").isNull())


def quarantine_releases(pieces: DataFrame, loads: DataFrame) -> DataFrame:
    """Transactions that leave the quarantine without a new version.

    ``loads`` lists every load id; the release load's predecessor is the
    load after which the transaction was last quarantined.
    """
    w = Window.partitionBy("transaction_id").orderBy("start")
    version = F.struct("source_file", "ingested_at", "record_updated_at")
    marked = pieces.select(
        "transaction_id",
        "start",
        F.col("rejection_reason"),
        version.alias("__v"),
        F.lag("rejection_reason").over(w).alias("__prev_reason"),
        F.lag(version).over(w).alias("__prev_v"),
        F.lag("start").over(w).alias("__prev_start"),
    )
    released = marked.where(
        F.col("__prev_reason").isNotNull() & F.col("rejection_reason").isNull() & (F.col("__v") == F.col("__prev_v"))
    )
    ordered = loads.select("batch_id").distinct()
    previous = ordered.select(F.col("batch_id").alias("__k"), F.lag("batch_id").over(Window.orderBy("batch_id")).alias("__j"))
    return released.join(previous, released["start"] == previous["__k"]).select(
        "transaction_id",
        F.col("__j").alias("rejected_batch"),
        F.col("start").alias("released_batch"),
        F.col("__prev_reason").alias("rejection_reason"),
    )


def load_ids(*landed: DataFrame) -> DataFrame:
    """Distinct load ids across landed tables (one incremental run each)."""
    out = None
    for df in landed:
        ids = df.select("batch_id")
        out = ids if out is None else out.unionByName(ids)
    return out.distinct()


def monthly_revenue_as_of(pieces: DataFrame, loads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly revenue as published after each load, from rebuild-mode pieces.

    Each accepted settled piece adds its count, USD amount and fee to its
    month from its start load and removes them at its end load; running
    sums over loads give every month's figures as of each load.  The grid of
    (load, month) is bounded by the number of loads and months, not by data,
    and is built by expanding each month over the load list.
    """
    from ledgerflow.functions import MONEY, fee_usd, month_start

    fee = fee_usd(F.col("transaction_type"), F.col("status"), F.col("amount_usd"), policy.fee_rate)
    contrib = pieces.where(accepted_piece() & (F.col("status") == "SETTLED")).select(
        month_start(F.col("transaction_date")).alias("revenue_month"),
        "start",
        "end",
        F.col("amount_usd").alias("__v"),
        fee.alias("__f"),
    )
    change = F.array(F.struct(F.col("start").alias("batch_id"), F.lit(1).alias("__n")), F.struct(F.col("end").alias("batch_id"), F.lit(-1).alias("__n")))
    signed = contrib.select("revenue_month", "__v", "__f", F.inline(change)).where(F.col("batch_id").isNotNull())
    # A row for each month and load at most, which two steps below read.
    deltas = stored(
        signed.groupBy("revenue_month", "batch_id").agg(
            F.sum("__n").alias("__n"), F.sum(F.col("__n") * F.col("__v")).alias("__v"), F.sum(F.col("__n") * F.col("__f")).alias("__f")
        ),
        "revenue_changes",
    )
    first = deltas.groupBy("revenue_month").agg(F.min("batch_id").alias("__first"))
    # The load ids are few (one per daily load), so they travel as an array
    # literal and each month is expanded to the loads from its first change on.
    load_list = sorted(r.batch_id for r in loads.select("batch_id").distinct().collect())
    all_loads = F.array(*[F.lit(x) for x in load_list]) if load_list else F.array().cast("array<string>")
    grid = first.select(
        "revenue_month", F.explode(F.filter(all_loads, lambda x: x >= F.col("__first"))).alias("as_of_batch")
    )
    d = deltas.withColumnRenamed("revenue_month", "__m")
    filled = grid.join(
        d, grid["revenue_month"].eqNullSafe(d["__m"]) & (grid["as_of_batch"] == d["batch_id"]), "left"
    ).select("as_of_batch", "revenue_month", "__n", "__v", "__f")
    w = Window.partitionBy("revenue_month").orderBy("as_of_batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = filled.select(
        "as_of_batch",
        "revenue_month",
        F.sum(F.coalesce("__n", F.lit(0))).over(w).cast("bigint").alias("settled_transaction_count"),
        F.sum(F.coalesce("__v", F.lit(0))).over(w).cast(MONEY).alias("settled_volume_usd"),
        F.sum(F.coalesce("__f", F.lit(0))).over(w).cast(MONEY).alias("revenue_usd"),
    )
    return running.where(F.col("settled_transaction_count") > 0)


def drift(incremental: DataFrame, rebuild: DataFrame) -> DataFrame:
    """Where load-by-load accepted transactions differ from a full rebuild, by kind.

    ``rebuild`` holds the classified transactions of the rebuild, accepted or not.
    """
    from ledgerflow.operators.classify import ACCEPTED_COLUMNS

    cols = [c for c in ACCEPTED_COLUMNS if c != "transaction_id"]
    inc = incremental.select("transaction_id", F.struct(*cols).alias("__i"))
    reb = rebuild.select("transaction_id", F.when(accepted_piece(), F.struct(*cols)).alias("__r"), F.col("rejection_reason").alias("rebuild_reason"))
    both = inc.join(reb, "transaction_id", "full").where(F.col("__i").isNotNull() | F.col("__r").isNotNull())
    version_differs = ~(
        F.col("__i.source_file").eqNullSafe(F.col("__r.source_file"))
        & F.col("__i.ingested_at").eqNullSafe(F.col("__r.ingested_at"))
        & F.col("__i.record_updated_at").eqNullSafe(F.col("__r.record_updated_at"))
    )
    values_differ = ~F.col("__i").eqNullSafe(F.col("__r"))
    kind = (
        F.when(F.col("__r").isNull(), F.lit("ONLY_INCREMENTAL"))
        .when(F.col("__i").isNull(), F.lit("ONLY_REBUILD"))
        .when(version_differs, F.lit("OTHER_VERSION"))
        .when(values_differ, F.lit("OTHER_VALUES"))
    )
    return both.withColumn("kind", kind).where(F.col("kind").isNotNull()).select("transaction_id", "kind", "rebuild_reason")


def skipped_by_mark(rebuild: DataFrame, stored: DataFrame, spec: EntitySpec) -> DataFrame:
    """Keys of the rebuild whose incrementally stored row is missing or differs."""
    keys = list(spec.out_keys)
    cols = [c for c in spec.columns]
    reb = rebuild.select(*keys, F.struct(*cols).alias("__r"))
    sto = stored.select(*[F.col(k).alias(f"__s_{k}") for k in keys], F.struct(*cols).alias("__s"))
    cond = [reb[k].eqNullSafe(sto[f"__s_{k}"]) for k in keys]
    joined = reb.join(sto, cond, "left").where(~F.col("__r").eqNullSafe(F.col("__s")))
    if spec.name == "fx_rates":
        record_key = F.concat_ws(
            "|",
            F.coalesce(F.date_format("rate_date", "yyyy-MM-dd"), F.lit("")),
            F.coalesce(F.col("base_currency"), F.lit("")),
            F.coalesce(F.col("quote_currency"), F.lit("")),
        )
    else:
        record_key = F.col(keys[0])
    return joined.select(
        F.lit(spec.name).alias("entity"),
        record_key.alias("record_key"),
        F.col("__r.ingestion_batch_id").alias("rebuild_batch"),
        F.col("__s.ingestion_batch_id").alias("stored_batch"),
    )

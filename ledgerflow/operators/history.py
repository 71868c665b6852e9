"""What was true when: periods between versions, and facts joined with the version in force.

A feed carries complete versions of a record, in any order and more than once.
Of the versions with one update time the top-ranked counts, as it does in the
silver tables; from then on it is in force until the next update time.  When a
version was loaded plays no part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS, Feed
from ledgerflow.functions import fold_upper
from ledgerflow.operators import conform
from ledgerflow.operators.gold import settled

CUSTOMER_ATTRIBUTES = ("full_name", "email", "country_code", "created_at", "customer_status")
MICROS_PER_HOUR = 3_600_000_000


def dated_versions(prepared: DataFrame, feed: Feed, at: str) -> DataFrame:
    """The top version of each record and update time, as ranking input.

    ``prepared`` is the feed's ranking input.  Lines are shuffled by record and
    sorted once, which serves the steps that follow, too.
    """
    rank = ["ingested_at", "source_file", *(f"__{field}" for field in feed.fields), "batch_id"]
    in_order = Window.partitionBy(f"__{feed.key[0]}").orderBy(*(F.col(c).asc_nulls_first() for c in (at, *rank)))
    following = prepared.select(at, *rank, F.lead(F.struct(at)).over(in_order).alias("__next"))
    return following.where(~F.struct(at).eqNullSafe(F.col("__next"))).drop("__next")


def periods(versions: DataFrame, key: str, at: str, values: Sequence[str]) -> DataFrame:
    """One row per period in which ``values`` stayed the same: ``key``, ``values``, ``valid_from``, ``valid_to``.

    ``versions`` has one row for each key and update time.  Rows without an
    update time count only for keys that have no others.
    """
    own = Window.partitionBy(key)
    in_order = own.orderBy(F.col(at).asc_nulls_first())
    state = F.struct(*values)
    dated = versions.withColumn("__dated", F.max(at).over(own)).where(F.col(at).isNotNull() | F.col("__dated").isNull())
    starts = dated.withColumn("__before", F.lag(state).over(in_order)).where(~state.eqNullSafe(F.col("__before")))
    return starts.select(key, *values, F.col(at).alias("valid_from"), F.lead(at).over(in_order).alias("valid_to"))


def customer_history(bronze: DataFrame) -> DataFrame:
    """The customer dimension with its history, one row per period of unchanged attributes."""
    versions = dated_versions(conform.customer_input(bronze), CUSTOMERS, "updated_at").select(*conform.customer_columns())
    return periods(versions, "customer_id", "updated_at", CUSTOMER_ATTRIBUTES).withColumn("is_current", F.col("valid_to").isNull())


def customer_states(bronze: DataFrame) -> DataFrame:
    """Periods of each customer's status and country."""
    versions = dated_versions(conform.customer_input(bronze), CUSTOMERS, "updated_at").select(*conform.customer_columns())
    return periods(versions.where("updated_at is not null"), "customer_id", "updated_at", ("customer_status", "country_code"))


def account_states(bronze: DataFrame) -> DataFrame:
    """Periods of each account's status."""
    versions = dated_versions(conform.account_input(bronze), ACCOUNTS, "updated_at").select(*conform.account_columns())
    return periods(versions.where("updated_at is not null"), "account_id", "updated_at", ("account_status",))


def with_state_at(rows: DataFrame, states: DataFrame, key: str, at: str) -> DataFrame:
    """Add the columns of the period of ``states`` in which ``at`` lies; they are null if there is none.

    Periods of a key do not overlap, so each row gives one row.  Pass
    ``states`` as a stored table: Spark then broadcasts it while it is small,
    and beyond that can split the rows of a busy key.
    """
    values = [name for name in states.columns if name not in (key, "valid_from", "valid_to")]
    side = states.select(F.col(key).alias("__key"), F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"), *values)
    inside = (F.col(at) >= F.col("__from")) & (F.col("__to").isNull() | (F.col(at) < F.col("__to")))
    return rows.join(side, (F.col(key) == F.col("__key")) & inside, "left").drop("__key", "__from", "__to")


def transactions_with_status_at_event(fact: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Each fact with the account status, customer status and country in force when it happened."""
    events = fact.select("transaction_id", "customer_id", "account_id", "transaction_timestamp")
    events = with_state_at(events, accounts, "account_id", "transaction_timestamp")
    events = with_state_at(events, customers, "customer_id", "transaction_timestamp")
    return events.select("transaction_id", "customer_id", "account_id", "transaction_timestamp", "account_status", "customer_status", "country_code")


def status_transition_times(bronze: DataFrame) -> DataFrame:
    """How often transactions move from one status to another, and the mean hours between the two.

    A row without ``to_status`` counts the transactions that end in
    ``from_status``.  Stages are cut and counted within a transaction first,
    so one shuffle by transaction serves all steps but the last.
    """
    rows = conform.transaction_input(bronze).where(F.col("record_updated_at").isNotNull() & F.col("__status").isNotNull())
    versions = dated_versions(rows, TRANSACTIONS, "record_updated_at")
    stages = periods(
        versions.select(F.col("__transaction_id").alias("transaction_id"), "record_updated_at", fold_upper(F.col("__status")).alias("from_status")),
        "transaction_id", "record_updated_at", ("from_status",),
    )
    after = Window.partitionBy("transaction_id").orderBy("valid_from")
    moves = stages.select(
        "transaction_id", "from_status", F.lead("from_status").over(after).alias("to_status"), (F.unix_micros("valid_to") - F.unix_micros("valid_from")).alias("__micros")
    )
    each = moves.groupBy("transaction_id", "from_status", "to_status").agg(F.count("*").alias("__moves"), F.sum(F.col("__micros").cast("decimal(28,0)")).alias("__micros"))
    found = each.groupBy("from_status", "to_status").agg(F.count("*").alias("transactions"), F.sum("__moves").alias("moves"), F.sum("__micros").alias("__micros"))
    return found.select("from_status", "to_status", "transactions", "moves", (F.col("__micros").cast("double") / F.col("moves") / MICROS_PER_HOUR).alias("mean_hours"))


def _previous_in_bucket(rows: DataFrame, group: Sequence[str], order: Sequence[str], bucket: Column) -> DataFrame:
    """Adds ``__previous``, the row before in its group, if it lies in the same or the preceding time bucket.

    Every bucket's last row is handed on to the next bucket, so buckets are
    ordered apart from each other and a busy group is spread over many tasks.
    """
    row = F.struct(*order)
    placed = rows.withColumns({"__bucket": bucket, "__own": F.lit(True)})
    last = placed.groupBy(*group, "__bucket").agg(F.max(row).alias("__row"))
    handed = last.select(*group, (F.col("__bucket") + 1).alias("__bucket"), *(F.col(f"__row.{name}").alias(name) for name in order), F.lit(False).alias("__own"))
    before = Window.partitionBy(*group, "__bucket").orderBy(*order)
    return placed.unionByName(handed, allowMissingColumns=True).withColumn("__previous", F.lag(row).over(before)).where("__own").drop("__own", "__bucket")


def repeated_charges(fact: DataFrame, seconds: int = 86_400) -> DataFrame:
    """Settled purchases that follow one of the same account, amount and currency within ``seconds``.

    ``fact`` is read twice, so pass it as a stored table.
    """
    columns = ("transaction_id", "customer_id", "account_id", "transaction_timestamp", "amount", "currency", "amount_usd")
    candidates = settled(fact, purchases_only=True).where(F.col("transaction_timestamp").isNotNull()).select(*columns)
    second = F.unix_seconds("transaction_timestamp")
    found = _previous_in_bucket(candidates, ("account_id", "amount", "currency"), ("transaction_timestamp", "transaction_id"), F.floor(second / F.lit(seconds)))
    apart = second - F.unix_seconds("__previous.transaction_timestamp")
    return found.where(apart <= seconds).select(
        "transaction_id", F.col("__previous.transaction_id").alias("previous_transaction_id"), "customer_id", "account_id", apart.alias("seconds_apart"), "amount_usd"
    )

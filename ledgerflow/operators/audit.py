"""Audits of the landed feeds: repeated lines, load reconciliation, rate corrections."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.feeds import TRANSACTIONS, Feed
from ledgerflow.functions import fold_upper, parse_date
from ledgerflow.operators import conform
from ledgerflow.session import stored


def exact_duplicates(landed: DataFrame, feed: Feed = TRANSACTIONS) -> DataFrame:
    """Lines landed more than once: same feed fields and source file (NULLs equal),
    with the number of copies and of distinct loads that carried them.

    Most lines land once, so hashes are counted first and only lines whose hash
    comes back are compared in full.  Partial aggregation collapses copies before
    the shuffle, so a heavily repeated line costs one partial row per task.
    """
    keys = [*feed.fields, "source_file"]
    hashed = landed.withColumn("__hash", F.xxhash64(*keys))
    again = stored(hashed.groupBy("__hash").count().where("count > 1").select("__hash"), "repeated_hashes")
    return (
        hashed.join(again, "__hash", "left_semi").groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("batch_id").alias("loads"))
        .where(F.col("copies") > 1)
    )


def record_key(feed: Feed) -> Column:
    """A feed's record key as one value; NULL key parts still make one key."""
    if feed.name == "fx_rates":
        return F.struct(
            parse_date(F.col("rate_date")).alias("d"),
            fold_upper(F.col("base_currency")).alias("b"),
            fold_upper(F.col("quote_currency")).alias("q"),
        )
    return F.struct(*[F.col(k) for k in feed.key])


def load_reconciliation(landed: DataFrame, current: DataFrame, feed: Feed) -> DataFrame:
    """Per load of one feed: rows, distinct keys, and keys whose current version it carried.

    ``current`` is the feed's current row per key with ``ingestion_batch_id``.
    """
    per_load = landed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(record_key(feed)).alias("distinct_keys")
    )
    owned = current.groupBy(F.col("ingestion_batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("current_keys"))
    return (
        per_load.join(owned, "batch_id", "left")
        .select(
            F.lit(feed.name).alias("feed"),
            "batch_id",
            "rows",
            "distinct_keys",
            F.coalesce(F.col("current_keys"), F.lit(0)).cast("bigint").alias("current_keys"),
        )
    )


def rate_corrections(bronze_rates: DataFrame) -> DataFrame:
    """Rate keys landed with at least two distinct rates: the first and the final rate.

    The first rate is that of the lowest-ranked line with a rate under the
    silver ranking (earliest load, then file, then rate text); the final
    rate is the silver one.  ``changed_after_load`` tells whether a line
    ingested after the key's first load carries a rate different from the
    first.  One shuffle on the key; NULL key parts group together.
    """
    keys = ["rate_date", "base_currency", "quote_currency"]
    rows = conform.rate_rows(bronze_rates)
    rank = F.struct("ingested_at", "source_file", "__exchange_rate")
    w = Window.partitionBy(*keys)
    with_first = rows.withColumns(
        {
            "__first_rate": F.min_by("exchange_rate", F.when(F.col("exchange_rate").isNotNull(), rank)).over(w),
            "__first_load": F.min("ingested_at").over(w),
        }
    )
    changed = (
        (F.col("ingested_at") > F.col("__first_load"))
        & F.col("exchange_rate").isNotNull()
        & (F.col("exchange_rate") != F.col("__first_rate"))
    )
    return (
        with_first.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("exchange_rate").alias("__low"),
            F.max("exchange_rate").alias("__high"),
            F.first("__first_rate").alias("first_rate"),
            F.max_by("exchange_rate", rank).alias("final_rate"),
            F.max(F.coalesce(changed, F.lit(False))).alias("changed_after_load"),
        )
        .where(F.col("__low") != F.col("__high"))
        .drop("__low", "__high")
    )


def table_changes(before: DataFrame | None, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How two states of a table differ: ``rows_added``, ``rows_changed`` and ``rows_removed``.

    Rows are compared on ``keys``, NULL matching NULL; a row has changed if any
    other column differs.
    """
    new = after.select(*(F.col(k).alias(f"__a{i}") for i, k in enumerate(keys)), F.struct(*after.columns).alias("__after"))
    old = after.limit(0) if before is None else before.select(*after.columns)
    old = old.select(*(F.col(k).alias(f"__b{i}") for i, k in enumerate(keys)), F.struct(*after.columns).alias("__before"))
    match = reduce(lambda x, y: x & y, (new[f"__a{i}"].eqNullSafe(old[f"__b{i}"]) for i in range(len(keys))))
    here, there = F.col("__after").isNotNull(), F.col("__before").isNotNull()
    return new.join(old, match, "full").agg(
        F.count_if(here & ~there).alias("rows_added"),
        F.count_if(here & there & ~F.col("__after").eqNullSafe(F.col("__before"))).alias("rows_changed"),
        F.count_if(~here & there).alias("rows_removed"),
    )

"""Suspicious-activity signals on settled purchases.

Three rules, one output row per transaction and rule that fires:

* LARGE_SETTLED_PURCHASE (HIGH): USD amount at or above a threshold;
* INTERNATIONAL_PURCHASE (MEDIUM): currency differs from the account's;
* MULTI_CHANNEL_24H (MEDIUM): the same customer has another settled
  purchase on a different channel within 24 hours (both rows flag).

The 24-hour band is a self-join in spirit, but pairing rows is quadratic
for a busy customer, and even a window per customer puts all of a hot
customer's purchases in one task.  Instead, time is cut into buckets as
wide as the band.  Two purchases in the same bucket are always within the
band; a purchase in bucket ``b`` can only reach buckets ``b - 1`` and
``b + 1`` otherwise, and only the latest (resp. earliest) purchase of
another channel there matters.  So each (customer, bucket) is summarised
by the number of channels it holds and, for the two channels with the
latest and the two with the earliest purchase, those times.  The summary
is built by aggregations (partial aggregation absorbs hot customers), stored,
and joined back to the purchases on (customer, bucket): an equi-join that AQE
splits when one customer's day is huge.  The answer is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import epoch_seconds
from ledgerflow.operators.gold import settled
from ledgerflow.policy import (
    DEFAULT_POLICY,
    INTERNATIONAL_PURCHASE,
    LARGE_SETTLED_PURCHASE,
    MULTI_CHANNEL_24H,
    Policy,
)
from ledgerflow.session import stored

SIGNAL_COLUMNS = ("transaction_id", "customer_id", "signal_date", "signal_type", "risk_level", "amount_usd", "channel")


def bucket_summaries(points: DataFrame) -> DataFrame:
    """Per (customer_id, __bucket): the number of channels, and for the two
    channels with the latest purchase their channel and time (``__last1_ch``,
    ``__last1``, ``__last2``), likewise for the earliest (``__first1_ch``,
    ``__first1``, ``__first2``).

    ``points`` holds ``customer_id, channel, __sec, __bucket`` for eligible
    purchases.  Rows are first reduced per channel, so the window that ranks
    channels sees a handful of rows per cell.  These few are shuffled once, by
    customer, which also serves whoever compares a customer's buckets.
    """
    cell = ["customer_id", "__bucket"]
    per_channel = points.groupBy(*cell, "channel").agg(F.max("__sec").alias("__hi"), F.min("__sec").alias("__lo")).repartition("customer_id")
    by_last = Window.partitionBy(*cell).orderBy(F.col("__hi").desc(), F.col("channel"))
    by_first = Window.partitionBy(*cell).orderBy(F.col("__lo").asc(), F.col("channel"))
    ranked = per_channel.withColumns(
        {"__r_last": F.row_number().over(by_last), "__r_first": F.row_number().over(by_first)}
    )
    return ranked.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("__channels"),
        F.max(F.when(F.col("__r_last") == 1, F.col("channel"))).alias("__last1_ch"),
        F.max(F.when(F.col("__r_last") == 1, F.col("__hi"))).alias("__last1"),
        F.max(F.when(F.col("__r_last") == 2, F.col("__hi"))).alias("__last2"),
        F.max(F.when(F.col("__r_first") == 1, F.col("channel"))).alias("__first1_ch"),
        F.max(F.when(F.col("__r_first") == 1, F.col("__lo"))).alias("__first1"),
        F.max(F.when(F.col("__r_first") == 2, F.col("__lo"))).alias("__first2"),
    )


def neighbourhoods(summary: DataFrame) -> DataFrame:
    """Per (customer_id, __bucket): the bucket's ``__channels``, the latest purchases
    of the bucket before (``__prev``) and the earliest of the one after (``__next``).
    """
    by_time = Window.partitionBy("customer_id").orderBy("__bucket")

    def beside(which: str, step: int) -> Column:
        stats = F.struct(f"__{which}1_ch", f"__{which}1", f"__{which}2")
        return F.when(F.lead("__bucket", step).over(by_time) == F.col("__bucket") + step, F.lead(stats, step).over(by_time))

    return summary.select("customer_id", "__bucket", "__channels", beside("last", -1).alias("__prev"), beside("first", 1).alias("__next"))


def multi_channel_flag(candidates: DataFrame, seconds: int = 86_400, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Add ``multi_channel`` to each candidate: another candidate of the same
    customer on a different channel lies within ``seconds`` (inclusive, whole
    epoch seconds).  Rows with a NULL customer, channel or time get false.
    """
    keep = tuple(candidates.columns) if keep is None else keep
    sec = epoch_seconds(F.col("transaction_timestamp"))
    base = candidates.select(*keep, sec.alias("__sec")).withColumn(
        "__bucket", F.floor(F.col("__sec") / F.lit(seconds))
    )
    eligible = F.col("customer_id").isNotNull() & F.col("channel").isNotNull() & F.col("__sec").isNotNull()
    summary = bucket_summaries(base.where(eligible).select("customer_id", "channel", "__sec", "__bucket"))
    joined = base.join(stored(neighbourhoods(summary), "bands"), ["customer_id", "__bucket"], "left")

    def other(role: str, which: str) -> Column:
        best_channel = F.col(f"{role}.__{which}1_ch")
        return F.when(best_channel != F.col("channel"), F.col(f"{role}.__{which}1")).otherwise(F.col(f"{role}.__{which}2"))

    same = F.col("__channels") >= 2
    before = (F.col("__sec") - other("__prev", "last")) <= seconds
    after = (other("__next", "first") - F.col("__sec")) <= seconds
    flag = eligible & F.coalesce(same | before | after, F.lit(False))
    return joined.select(*keep, F.coalesce(flag, F.lit(False)).alias("multi_channel"))


def signal_rows(flagged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per candidate and signal that fires, from candidates carrying ``multi_channel``."""

    def signal(cond: Column, kind: str, risk: str) -> Column:
        return F.when(cond, F.struct(F.lit(kind).alias("signal_type"), F.lit(risk).alias("risk_level")))

    fired = F.filter(
        F.array(
            signal(F.col("amount_usd") >= F.lit(policy.large_purchase_usd), LARGE_SETTLED_PURCHASE, "HIGH"),
            signal(F.col("is_international"), INTERNATIONAL_PURCHASE, "MEDIUM"),
            signal(F.col("multi_channel"), MULTI_CHANNEL_24H, "MEDIUM"),
        ),
        lambda s: s.isNotNull(),
    )
    return flagged.withColumn("__signal", F.explode(fired)).select(
        "transaction_id",
        "customer_id",
        F.col("transaction_date").alias("signal_date"),
        F.col("__signal.signal_type").alias("signal_type"),
        F.col("__signal.risk_level").alias("risk_level"),
        "amount_usd",
        "channel",
    )


CANDIDATE_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "transaction_timestamp",
    "channel",
    "amount_usd",
    "is_international",
)


def risk_signals(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All three signals in one pass over the settled purchases of ``fact``."""
    candidates = settled(fact, purchases_only=True).select(*CANDIDATE_COLUMNS)
    return signal_rows(multi_channel_flag(candidates, policy.band_seconds), policy)


def large_purchases(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Settled purchases at or above the large-purchase threshold (risk HIGH)."""
    candidates = settled(fact, purchases_only=True).where(F.col("amount_usd") >= F.lit(policy.large_purchase_usd))
    return signal_rows(candidates.select(*CANDIDATE_COLUMNS).withColumn("multi_channel", F.lit(False)), policy).where(
        F.col("signal_type") == LARGE_SETTLED_PURCHASE
    )


def international_purchases(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Settled purchases in a currency other than the account's (risk MEDIUM)."""
    candidates = settled(fact, purchases_only=True).where(F.col("is_international"))
    return signal_rows(candidates.select(*CANDIDATE_COLUMNS).withColumn("multi_channel", F.lit(False)), policy).where(
        F.col("signal_type") == INTERNATIONAL_PURCHASE
    )


def multi_channel_purchases(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Settled purchases with another purchase of the customer on a different channel within the band."""
    candidates = settled(fact, purchases_only=True).select(*CANDIDATE_COLUMNS)
    flagged = multi_channel_flag(candidates, policy.band_seconds).where(F.col("multi_channel"))
    return signal_rows(flagged, policy).where(F.col("signal_type") == MULTI_CHANNEL_24H)

"""Gold: the transaction fact table, the spend and revenue marts and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import fee_usd, mean_money, month_start, sum_money, sum_where
from ledgerflow.policy import DEFAULT_POLICY, Policy

FACT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "account_id",
    "transaction_date",
    "transaction_timestamp",
    "transaction_type",
    "channel",
    "currency",
    "amount",
    "amount_usd",
    "fee_amount_usd",
    "is_international",
    "status",
    "ingestion_batch_id",
    "record_updated_at",
)


def transaction_fact(accepted: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The reporting columns of accepted transactions plus the platform fee in USD."""
    fee = fee_usd(F.col("transaction_type"), F.col("status"), F.col("amount_usd"), policy.fee_rate)
    return accepted.withColumn("fee_amount_usd", fee).select(*FACT_COLUMNS)


def settled(fact: DataFrame, purchases_only: bool = False) -> DataFrame:
    """Settled rows, optionally purchases only."""
    cond = F.col("status") == "SETTLED"
    if purchases_only:
        cond = cond & (F.col("transaction_type") == "PURCHASE")
    return fact.where(cond)


def daily_customer_spend(fact: DataFrame) -> DataFrame:
    """Count, total, mean and international part of settled USD amounts per day and customer.

    Every settled type counts, withdrawals and negative transfers included.
    Partial aggregation runs before the shuffle, so a busy customer sends one
    partial row per task.
    """
    return (
        settled(fact)
        .groupBy("transaction_date", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            sum_money(F.col("amount_usd")).alias("total_spend_usd"),
            mean_money(F.col("amount_usd")).alias("average_transaction_usd"),
            sum_where(F.col("is_international"), F.col("amount_usd")).alias("international_spend_usd"),
        )
    )


def monthly_revenue(fact: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Settled count, USD volume and summed per-row fees per month (and optional extra keys)."""
    return (
        settled(fact)
        .withColumn("revenue_month", month_start(F.col("transaction_date")))
        .groupBy("revenue_month", *by)
        .agg(
            F.count(F.lit(1)).alias("settled_transaction_count"),
            sum_money(F.col("amount_usd")).alias("settled_volume_usd"),
            sum_money(F.col("fee_amount_usd")).alias("revenue_usd"),
        )
    )


def spend_report(daily: DataFrame) -> DataFrame:
    """Newest date first, then highest spend; NULL dates last."""
    return daily.orderBy(F.col("transaction_date").desc_nulls_last(), F.col("total_spend_usd").desc_nulls_last())


def revenue_report(monthly: DataFrame) -> DataFrame:
    """Newest month first; a NULL month last."""
    return monthly.orderBy(F.col("revenue_month").desc_nulls_last())


def signal_report(signals: DataFrame) -> DataFrame:
    """Newest date first, then customer and signal type ascending; NULLs last."""
    return signals.orderBy(
        F.col("signal_date").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("signal_type").asc_nulls_last(),
    )

"""Reports over the published tables: volumes, rates, rankings, sketches and scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import MONEY, month_start, normalize_code, sum_money, sum_where, utc_date
from ledgerflow.functions.timeparse import instant
from ledgerflow.operators.classify import in_quote, usd_rates, with_rate
from ledgerflow.operators.gold import monthly_revenue, settled
from ledgerflow.policy import MULTI_CHANNEL_24H, SUPPORTED_CURRENCIES, INTERNATIONAL_PURCHASE, LARGE_SETTLED_PURCHASE


def _count() -> Column:
    return F.count(F.lit(1))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, keeping one copy of each key column."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    if how == "full":
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], renamed[f"__r_{k}"]))
    return joined.drop(*[f"__r_{k}" for k in keys])


# ------------------------------------------------------------- volumes --
def daily_transaction_volume(fact: DataFrame) -> DataFrame:
    """Per transaction date: all accepted rows, settled rows, settled USD volume, distinct customers."""
    is_settled = F.col("status") == "SETTLED"
    return fact.groupBy("transaction_date").agg(
        _count().alias("transactions"),
        F.count_if(is_settled).alias("settled_transactions"),
        sum_where(is_settled, F.col("amount_usd")).alias("settled_volume_usd"),
        F.countDistinct("customer_id").alias("customers"),
    )


def top_active_customers(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most accepted transactions (ties by customer id)."""
    per_customer = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            _count().alias("transactions"),
            sum_where(F.col("status") == "SETTLED", F.col("amount_usd")).alias("settled_volume_usd"),
        )
    )
    order = [F.col("transactions").desc(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "customer_id",
        "transactions",
        "settled_volume_usd",
    )


def international_share_monthly(fact: DataFrame) -> DataFrame:
    """Per month: settled purchases, the international ones, and their share."""
    return (
        settled(fact, purchases_only=True)
        .groupBy(month_start(F.col("transaction_date")).alias("month"))
        .agg(_count().alias("settled_purchases"), F.count_if(F.col("is_international")).alias("international_purchases"))
        .withColumn("international_share", F.col("international_purchases") / F.col("settled_purchases"))
    )


def failure_rate_daily(classified: DataFrame) -> DataFrame:
    """Per transaction date: latest versions, failed and rejected ones, and their rates."""
    return (
        classified.groupBy("transaction_date")
        .agg(
            _count().alias("transactions"),
            F.count_if(F.col("status") == "FAILED").alias("failed"),
            F.count_if(F.col("rejection_reason").isNotNull()).alias("rejected"),
        )
        .withColumns(
            {
                "failure_rate": F.col("failed") / F.col("transactions"),
                "rejection_rate": F.col("rejected") / F.col("transactions"),
            }
        )
    )


def monthly_revenue_by_channel_currency(fact: DataFrame) -> DataFrame:
    """Monthly settled volume and fees per channel and transaction currency."""
    return monthly_revenue(fact, by=("channel", "currency")).select(
        "revenue_month", "channel", "currency", "settled_transaction_count", "settled_volume_usd", "revenue_usd"
    )


def spend_by_country_month(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Settled USD volume per month and customer country.

    Rows are first summed per (month, customer), so the join to customers
    moves one row per customer and month however busy the customer is.
    """
    per_customer = (
        settled(fact)
        .groupBy(month_start(F.col("transaction_date")).alias("month"), "customer_id")
        .agg(_count().alias("n"), F.sum("amount_usd").alias("v"))
    )
    countries = customers.select("customer_id", "country_code")
    return (
        per_customer.join(countries, "customer_id", "left")
        .groupBy("month", "country_code")
        .agg(
            F.countDistinct("customer_id").alias("customers"),
            F.sum("n").alias("settled_transactions"),
            F.sum("v").cast(MONEY).alias("settled_volume_usd"),
        )
    )


def account_customer_mismatch(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Accepted transactions whose customer has no record (MISSING_CUSTOMER) or is not ACTIVE."""
    status = customers.select("customer_id", "customer_status", F.lit(True).alias("__found"))
    joined = fact.select("transaction_id", "customer_id").join(status, "customer_id", "left")
    issue = F.when(F.col("__found").isNull(), F.lit("MISSING_CUSTOMER")).when(
        F.col("customer_status").isNotNull() & (F.col("customer_status") != "ACTIVE"), F.lit("INACTIVE_CUSTOMER")
    )
    return (
        joined.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("transaction_id", "customer_id", "customer_status", "issue")
    )


def busy_customer_signal_load(fact: DataFrame, signals: DataFrame) -> DataFrame:
    """Per customer and day: settled purchases, distinct channels, multi-channel signals."""
    purchases = (
        settled(fact, purchases_only=True)
        .groupBy("customer_id", "transaction_date")
        .agg(_count().alias("purchases"), F.countDistinct("channel").alias("channels"))
    )
    multi = (
        signals.where(F.col("signal_type") == MULTI_CHANNEL_24H)
        .groupBy("customer_id", F.col("signal_date").alias("transaction_date"))
        .agg(_count().alias("multi_channel_signals"))
    )
    return _null_safe_join(purchases, multi, ["customer_id", "transaction_date"], "left").select(
        "customer_id",
        "transaction_date",
        "purchases",
        "channels",
        F.coalesce(F.col("multi_channel_signals"), F.lit(0)).cast("bigint").alias("multi_channel_signals"),
    )


def customer_risk_summary(fact: DataFrame, signals: DataFrame) -> DataFrame:
    """Signals per customer by type, flagged transactions, and settled purchase volume."""
    per_customer = signals.groupBy("customer_id").agg(
        F.count_if(F.col("signal_type") == LARGE_SETTLED_PURCHASE).alias("large_count"),
        F.count_if(F.col("signal_type") == INTERNATIONAL_PURCHASE).alias("international_count"),
        F.count_if(F.col("signal_type") == MULTI_CHANNEL_24H).alias("multi_channel_count"),
        F.countDistinct("transaction_id").alias("flagged_transactions"),
    )
    volume = settled(fact, purchases_only=True).groupBy("customer_id").agg(sum_money(F.col("amount_usd")).alias("settled_purchase_usd"))
    return _null_safe_join(per_customer, volume, ["customer_id"], "left").select(
        "customer_id", "large_count", "international_count", "multi_channel_count", "flagged_transactions", "settled_purchase_usd"
    )


def frozen_account_activity(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accepted transactions on FROZEN or CLOSED accounts at or after the account's last change."""
    frozen = accounts.where(F.col("account_status").isin("FROZEN", "CLOSED") & F.col("updated_at").isNotNull()).select(
        "account_id", "account_status", F.col("updated_at").alias("status_since")
    )
    return (
        fact.select("account_id", "transaction_timestamp", "amount_usd")
        .join(frozen, "account_id", "inner")
        .where(F.col("transaction_timestamp") >= F.col("status_since"))
        .groupBy("account_id", "account_status", "status_since")
        .agg(_count().alias("transactions"), sum_money(F.col("amount_usd")).alias("amount_usd"))
    )


# --------------------------------------------------------- transactions --
def future_dated(latest: DataFrame, now: dt.datetime) -> DataFrame:
    """Latest versions stamped after ``now``, with whole seconds ahead (rounded down)."""
    clock = instant(now)
    micros = F.unix_micros(F.col("transaction_timestamp")) - F.unix_micros(clock)
    return latest.where(F.col("transaction_timestamp") > clock).select(
        "transaction_id",
        "account_id",
        "transaction_timestamp",
        "record_updated_at",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("seconds_ahead"),
    )


def rejection_reason_daily_counts(rejected: DataFrame) -> DataFrame:
    """Quarantined transactions per transaction date and reason, with the amount total."""
    return rejected.groupBy(utc_date(F.col("transaction_timestamp")).alias("transaction_date"), "rejection_reason").agg(
        _count().alias("transactions"), sum_money(F.col("amount")).alias("amount_total")
    )


def fx_rate_gaps(latest: DataFrame, rates: DataFrame, quote: str = "USD") -> DataFrame:
    """(currency, date) pairs used by transactions that have no rate into ``quote``."""
    used = (
        latest.where(F.col("currency").isNotNull() & (F.col("currency") != quote) & F.col("transaction_timestamp").isNotNull())
        .groupBy("currency", utc_date(F.col("transaction_timestamp")).alias("rate_date"))
        .agg(_count().alias("transactions"))
    )
    known = usd_rates(rates, quote)
    cond = (F.col("rate_date") == F.col("__rate_date")) & (F.col("currency") == F.col("__base_currency"))
    return used.join(known, cond, "left_anti")


def transactions_in_quote_currency(latest_rows: DataFrame, rates: DataFrame, quote: str = "USD") -> DataFrame:
    """Each latest amount in ``quote`` on exact-date rates, after normalising the currency code."""
    tx = latest_rows.select(
        "transaction_id", "amount", F.col("__currency").alias("raw_currency"), utc_date(F.col("transaction_timestamp")).alias("__date")
    )
    converted = with_rate(tx, rates, currency="raw_currency", date="__date", quote=quote)
    return converted.select("transaction_id", "currency_code", "exchange_rate", in_quote(converted).alias("amount_in_quote"))


def currency_code_audit(latest_rows: DataFrame) -> DataFrame:
    """Per normalised currency code: latest versions, whether supported, raw spellings."""
    raw = F.col("__currency")
    return (
        latest_rows.withColumn("currency_code", normalize_code(raw))
        .groupBy("currency_code")
        .agg(
            _count().alias("transactions"),
            (F.countDistinct(raw) + F.max(raw.isNull().cast("int"))).cast("bigint").alias("raw_variants"),
        )
        .select(
            "currency_code",
            "transactions",
            F.col("currency_code").isin(list(SUPPORTED_CURRENCIES)).alias("supported"),
            "raw_variants",
        )
    )


# ------------------------------------------------------------- sketches --
def daily_active_customers_approx(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct customers per day from a mergeable HLL sketch of ``2**lg_k`` buckets.

    Sketches are built per task and merged, so memory per group is fixed
    (16 KiB at lg_k=14, about 0.8% standard error); small counts are kept as
    exact coupon lists, and the estimate is rounded to a whole customer.
    """
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("transaction_date")
        .agg(F.hll_sketch_agg("customer_id", lg_k).alias("__sketch"))
        .select("transaction_date", F.round(F.hll_sketch_estimate("__sketch")).cast("double").alias("active_customers_estimate"))
    )


def amount_quantiles_by_currency(accepted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of accepted amounts per currency (rank error 1/accuracy).

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    and returns amounts that occur in the group.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        accepted.where(F.col("amount").isNotNull())
        .groupBy("currency")
        .agg(_count().alias("transactions"), q.alias("__q"))
        .select(
            "currency",
            "transactions",
            F.col("__q")[0].cast(MONEY).alias("p50"),
            F.col("__q")[1].cast(MONEY).alias("p90"),
            F.col("__q")[2].cast(MONEY).alias("p99"),
        )
    )


def heavy_hitter_accounts(landed: DataFrame, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Accounts carrying at least ``share`` of all landed transaction versions, in one pass.

    A mergeable frequent-items sketch keeps at most ``counters`` accounts per
    task, however many there are.  Its counts can be off by a few
    ``counters``-ths of all rows, so accounts down to 95 % of the share are kept:
    none above it is missed.
    """
    most = int(1 / (0.9 * share)) + 1
    sketch = F.expr(f"approx_top_k(account_id, {most}, {counters})")
    top = landed.agg(_count().alias("__all"), sketch.alias("__top")).select("__all", F.inline("__top"))
    return top.where(F.col("count") >= F.col("__all") * F.lit(0.95 * share)).select(
        F.col("item").alias("account_id"), F.col("count").cast("double").alias("rows_estimate")
    )


# ------------------------------------------------------ models and scores --
def monthly_revenue_forecast(monthly: DataFrame) -> DataFrame:
    """Next month's settled volume and fee revenue from a least-squares trend.

    The monthly series is small (one row per month), so the fit is a global
    aggregate: ``regr_slope``/``regr_intercept`` over the month index.  With a
    single month of history the forecast is that month's value.
    """
    hist = monthly.where(F.col("revenue_month").isNotNull()).withColumn(
        "__x", (F.year("revenue_month") * 12 + F.month("revenue_month")).cast("double")
    )
    vol = F.col("settled_volume_usd").cast("double")
    rev = F.col("revenue_usd").cast("double")
    fit = hist.agg(
        F.count(F.lit(1)).alias("history_months"),
        F.max("__x").alias("__last"),
        F.regr_slope(vol, F.col("__x")).alias("__vs"),
        F.regr_intercept(vol, F.col("__x")).alias("__vi"),
        F.regr_slope(rev, F.col("__x")).alias("__rs"),
        F.regr_intercept(rev, F.col("__x")).alias("__ri"),
        F.avg(vol).alias("__vm"),
        F.avg(rev).alias("__rm"),
    )
    nxt = F.col("__last") + 1
    year = F.floor((nxt - 1) / 12).cast("int")
    month = (nxt - year * 12).cast("int")

    def predict(slope: str, intercept: str, mean: str) -> Column:
        linear = F.col(slope) * nxt + F.col(intercept)
        return F.coalesce(linear, F.col(mean)).cast("decimal(38,6)").cast(MONEY)

    return fit.where(F.col("history_months") > 0).select(
        F.make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("forecast_month"),
        F.col("history_months"),
        predict("__vs", "__vi", "__vm").alias("settled_volume_usd_forecast"),
        predict("__rs", "__ri", "__rm").alias("revenue_usd_forecast"),
        F.lit("linear_trend").alias("method"),
    )


def spend_anomaly_scores(daily: DataFrame, min_history: int = 3) -> DataFrame:
    """Score each customer-day of settled spend against the customer's earlier days.

    ``z_score`` is (today - mean of earlier days) / their sample standard
    deviation; it is NULL until ``min_history`` earlier days exist.  Where all
    earlier days are equal, a tenth of their mean stands for the deviation.  Daily rows are already one per customer and
    day, so a busy customer's window holds days, not transactions.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("transaction_date").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    spend = F.col("total_spend_usd").cast("double")
    scored = daily.where(F.col("transaction_date").isNotNull()).withColumns(
        {
            "history_days": F.count(spend).over(w),
            "history_mean_usd": F.avg(spend).over(w),
            "__sd": F.stddev_samp(spend).over(w),
        }
    )
    spread = F.when(F.col("__sd") > 0, F.col("__sd")).otherwise(F.greatest(F.abs("history_mean_usd") / 10, F.lit(0.01)))
    z = F.when(F.col("history_days") >= min_history, (spend - F.col("history_mean_usd")) / spread)
    return scored.select(
        "customer_id",
        "transaction_date",
        "total_spend_usd",
        "history_days",
        F.col("history_mean_usd"),
        z.alias("z_score"),
        (F.abs(z) >= 3).alias("is_anomaly"),
    )



def fee_revenue_by_account_type(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly settled volume and fee revenue per account type of the paying account.

    Rows are summed per (month, account) before the join to accounts, so a
    busy account contributes one row per month to the join.
    """
    per_account = (
        settled(fact)
        .groupBy(month_start(F.col("transaction_date")).alias("revenue_month"), "account_id")
        .agg(_count().alias("__n"), F.sum("amount_usd").alias("__v"), F.sum("fee_amount_usd").alias("__f"))
    )
    types = accounts.select("account_id", "account_type")
    return (
        per_account.join(types, "account_id", "left")
        .groupBy("revenue_month", "account_type")
        .agg(
            F.countDistinct("account_id").alias("accounts"),
            F.sum("__n").alias("settled_transactions"),
            F.sum("__v").cast(MONEY).alias("settled_volume_usd"),
            F.sum("__f").cast(MONEY).alias("revenue_usd"),
        )
    )


def settlement_lag_daily(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per transaction date, how long settled purchases took from event to their settled version.

    The lag is the settled version's update time minus the event time, in
    seconds; the median and 90th percentile come from a bounded quantile
    summary, the count, mean and maximum are exact.
    """
    lag = (F.unix_micros(F.col("record_updated_at")) - F.unix_micros(F.col("transaction_timestamp"))) / F.lit(1_000_000.0)
    rows = settled(fact, purchases_only=True).where(
        F.col("record_updated_at").isNotNull() & F.col("transaction_timestamp").isNotNull()
    )
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    return rows.groupBy("transaction_date").agg(
        _count().alias("settled_purchases"),
        F.avg(lag).alias("mean_lag_seconds"),
        q[0].alias("p50_lag_seconds"),
        q[1].alias("p90_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
    )


def customer_churn_monthly(fact: DataFrame) -> DataFrame:
    """Per month: customers active the month before, and those of them without a transaction this month.

    Each customer's active month also counts as the "month before" of the next
    one, so a grouping takes the place of a self-join.  The window runs over
    one row for each month and drops what follows the last active one.
    """
    active = fact.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()).select(
        month_start(F.col("transaction_date")).alias("month"), "customer_id"
    )
    here = F.struct(F.col("month").alias("month"), F.lit(True).alias("now"))
    following = F.struct(F.add_months("month", 1).cast("timestamp").alias("month"), F.lit(False).alias("now"))
    seen = active.distinct().select("customer_id", F.inline(F.array(here, following)))
    per_customer = seen.groupBy("month", "customer_id").agg(F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before"))
    months = per_customer.groupBy("month").agg(
        F.count_if("before").alias("previous_customers"),
        F.count_if(F.col("before") & ~F.col("now")).alias("churned_customers"),
        F.bool_or("now").alias("__active"),
    )
    last = F.max(F.when(F.col("__active"), F.col("month"))).over(Window.partitionBy())
    return (
        months.withColumn("__last", last)
        .where((F.col("previous_customers") > 0) & (F.col("month") <= F.col("__last")))
        .select("month", "previous_customers", "churned_customers", (F.col("churned_customers") / F.col("previous_customers")).alias("churn_rate"))
    )


def customer_first_activity(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per customer: the first accepted transaction and the whole days from its account's opening to it.

    The earliest transaction per customer is a partial aggregation
    (``min_by`` on the event time, ties by transaction id), so a busy
    customer sends one partial row per task; only the per-customer winners
    are joined to accounts.
    """
    timed = fact.where(F.col("customer_id").isNotNull() & F.col("transaction_timestamp").isNotNull())
    order = F.struct("transaction_timestamp", "transaction_id")
    first = timed.groupBy("customer_id").agg(
        _count().alias("accepted_transactions"),
        F.min_by(F.struct("transaction_id", "account_id", "transaction_timestamp"), order).alias("__first"),
    )
    opened = accounts.select(F.col("account_id").alias("__account_id"), "opened_at")
    joined = first.join(opened, F.col("__first.account_id") == F.col("__account_id"), "left")
    days = F.floor((F.unix_seconds(F.col("__first.transaction_timestamp")) - F.unix_seconds(F.col("opened_at"))) / F.lit(86_400))
    return joined.select(
        "customer_id",
        F.col("__first.transaction_id").alias("first_transaction_id"),
        F.col("__first.transaction_timestamp").alias("first_transaction_at"),
        F.col("__first.account_id").alias("account_id"),
        F.col("opened_at").alias("account_opened_at"),
        days.cast("bigint").alias("days_from_opening"),
        "accepted_transactions",
    )

"""Hourly event-time volume per channel, counting late arrivals.

Spark's streaming aggregation cannot count distinct values, and a
watermark would drop the late versions this report must count.  Each
micro-batch is therefore reduced to one row per (hour, channel,
transaction) with its version and late-version counts and written to its
own ``epoch=<id>`` folder; a replayed micro-batch overwrites its folder, so
nothing is counted twice.  The report sums the folders and counts
distinct transactions per (hour, channel).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions import fold_upper, parse_instant

# A version is late when it lands more than this long after its hour closed.
LATE_AFTER_HOURS = 48


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Per (hour, channel, transaction): versions and late versions in ``batch``."""
    ts = parse_instant(F.col("transaction_timestamp"))
    start = F.date_trunc("hour", ts)
    late = F.col("ingested_at") > start + F.expr(f"INTERVAL {1 + LATE_AFTER_HOURS} HOURS")
    return (
        batch.where(ts.isNotNull())
        .groupBy(start.alias("window_start"), fold_upper(F.col("channel")).alias("channel"), "transaction_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.count_if(late).alias("late_versions"))
    )


def start_hourly_volume(stream: DataFrame, partials_path: str, checkpoint: str) -> StreamingQuery:
    """Write each micro-batch's partial counts to its own epoch folder."""

    def apply(batch: DataFrame, epoch: int) -> None:
        hourly_partials(batch).write.mode("overwrite").parquet(f"{partials_path}/epoch={epoch}")

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )


def hourly_volume(spark: SparkSession, partials_path: str) -> DataFrame:
    """The report over every committed micro-batch."""
    partials = spark.read.parquet(partials_path)
    return partials.groupBy("window_start", "channel").agg(
        F.sum("versions").cast("bigint").alias("versions"),
        F.countDistinct("transaction_id").alias("transactions"),
        F.sum("late_versions").cast("bigint").alias("late_versions"),
    )

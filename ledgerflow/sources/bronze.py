"""Bronze: append-only history of landed lines with load lineage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.feeds import Feed
from ledgerflow.functions.timeparse import instant


def stamp_lineage(df: DataFrame, batch_id: str | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Add load lineage: batch id, ingest instant and its UTC calendar date.

    Columns already present (as on landed tables) are kept unless a value is
    given; ``at`` fixes the clock, else the load uses the current time.
    """
    if batch_id is not None or "batch_id" not in df.columns:
        df = df.withColumn("batch_id", F.lit(batch_id))
    if at is not None:
        df = df.withColumn("ingested_at", instant(at))
    elif "ingested_at" not in df.columns:
        df = df.withColumn("ingested_at", F.current_timestamp())
    return df.withColumn("record_loaded_date", F.to_date("ingested_at"))


def payload(fields: tuple[str, ...]) -> Column:
    """Compact JSON object text of the feed fields; NULL fields are omitted."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]))


def with_payload(df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Keep the declared fields as JSON text in ``raw_payload``."""
    return df.withColumn("raw_payload", payload(fields))


def to_bronze(landed: DataFrame, feed: Feed) -> DataFrame:
    """Bronze rows of a feed: fields as text, lineage, load date and payload.

    One output row per input row; repeated lines stay repeated.
    """
    stamped = stamp_lineage(landed)
    return stamped.select(
        *feed.fields,
        "batch_id",
        "source_file",
        "ingested_at",
        "record_loaded_date",
        payload(feed.fields).alias("raw_payload"),
    )

"""Choosing the current version of each record (type 1 history)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_order(updated: Column, tie_fields: Sequence[str]) -> list[Column]:
    """Greatest version first: update time (NULL lowest), ingest time,
    source file, then the feed fields as text (NULL lowest)."""
    return [
        updated.desc_nulls_last(),
        F.col("ingested_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        *[F.col(f).desc_nulls_last() for f in tie_fields],
    ]


def rate_version_order(tie_field: str = "exchange_rate") -> list[Column]:
    """Rates: the latest load wins, then the later file, then the greater rate text."""
    return [
        F.col("ingested_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col(tie_field).desc_nulls_last(),
    ]


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``; NULL key parts group together.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated versions do not all cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")

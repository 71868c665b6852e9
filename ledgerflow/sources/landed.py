"""Reading landed feed lines with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.feeds import Feed


def table_path(root: str, feed: Feed) -> str:
    """Location of a feed's landed-lines table (Parquet) under ``root``."""
    return f"{root.rstrip('/')}/{feed.table}.parquet"


def read_landed(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Landed lines of a feed with their lineage, read with the declared schema.

    The schema is declared, never inferred: every feed field is text and
    columns a file lacks come back NULL.  Parquet gives column pruning and
    predicate pushdown on ``batch_id`` for per-load slices.
    """
    return spark.read.schema(feed.landed_schema).parquet(table_path(root, feed))


def read_feed_json(spark: SparkSession, paths: str | list[str], feed: Feed, landing_root: str | None = None) -> DataFrame:
    """JSONL files of a feed, with the declared schema and each line's source file.

    ``source_file`` is the file's path, relative to ``landing_root`` when
    given.  Fields a file lacks are NULL and extra fields are dropped.
    """
    df = spark.read.schema(feed.schema).json(paths)
    path = F.col("_metadata.file_path")
    if landing_root:
        prefix = landing_root.rstrip("/") + "/"
        path = F.regexp_replace(path, "^.*?" + _regex_escape(prefix.split("://")[-1].lstrip("/")), "")
    return df.select(*feed.fields, path.alias("source_file"))


def _regex_escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)


def up_to_batch(df: DataFrame, batch_id: str) -> DataFrame:
    """Rows landed by loads up to and including ``batch_id`` (text order is time order)."""
    return df.where(F.col("batch_id") <= F.lit(batch_id))

"""Continuous landing of the transaction feed into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.feeds import TRANSACTIONS, Feed
from ledgerflow.sources.bronze import to_bronze


def start_bronze_stream(stream: DataFrame, bronze_path: str, checkpoint: str, feed: Feed = TRANSACTIONS) -> StreamingQuery:
    """Append every streamed line to the bronze table with lineage and payload.

    The Parquet file sink commits each micro-batch in its own log, so after
    a restart from ``checkpoint`` every line is in bronze exactly once
    (readers use the sink's log and ignore files of unfinished batches).
    """
    return (
        to_bronze(stream, feed)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", bronze_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )

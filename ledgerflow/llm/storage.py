"""Intermediate tables in the cluster's shared folder, which outlive lost executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import shared_dir

# While a table is written, shuffle files go as soon as they are read, so that
# steps that follow each other do not add up on the executors' disks, and
# Python workers get fewer texts at a time than Spark's 10,000.
WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Apply session settings for a while."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Scratch:
    """Writes tables below ``spark.checkpoint.dir`` and reads them back, which cuts their lineage."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = f"{shared_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
        self.written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once; later plans read the files instead of computing it again."""
        path = self.path(name)
        with settings(self.spark, WRITING):
            df.write.parquet(path)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this object has written and nothing reads any more."""
        if name in self.written:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.written.discard(name)

"""Stored tables: append-only history, full replacements and merges of changed rows.

Tables are Parquet folders on shared storage, ``<root>/<layer>/<table>``:

* a history holds one folder ``run=...`` for each run that added rows;
* a replaced table holds its versions, ``v00000001``, ``v00000002``, ...;
* a merged table is cut into parts by a hash of its key, and a merge adds a
  folder ``u...`` with the parts it touched, so files of other parts stay.

A folder counts once Spark has written its ``_SUCCESS`` mark: a write that
stops leaves the table as it was, and is simply repeated.  After every write the
catalog's view ``<layer>.<table>`` is pointed at what is current, so
``spark.table("gold.gold_monthly_revenue")`` always reads the last state.
Folders that are no longer current are kept; retention is left to the
storage's lifecycle rules.  Streams, which write a version for each micro-batch,
delete those that they have written and superseded.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")
PART = "__part"


class Warehouse:
    """Tables grouped in layer schemas below ``root``."""

    # Folders that this process has written.
    _made: set[str] = set()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (Hadoop FileSystem, so any shared store works) --
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p))

    def write_marker(self, path: str, text: str = "") -> None:
        """Create a small marker file (used for stage and load bookkeeping)."""
        fs, p = self._fs_path(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def has_marker(self, path: str) -> bool:
        return self._exists(path)

    def read_marker(self, path: str) -> str:
        """The text of a marker file, empty if there is none."""
        if not self._exists(path):
            return ""
        fs, p = self._fs_path(path)
        source = fs.open(p)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()

    # -- layers and names --
    def ensure_layers(self, layers: tuple[str, ...] = LAYERS) -> None:
        """Create the layer folders, and the layer schemas of the session catalog, if absent."""
        for layer in layers:
            fs, p = self._fs_path(f"{self.root}/{layer}")
            fs.mkdirs(p)
            location = f"{self.root}/{layer}".replace("'", "\\'")
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{location}'")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def register(self, layer: str, name: str) -> None:
        """Point the catalog's view of a table at its current files."""
        self.ensure_layers((layer,))
        folders, schema = self.current(layer, name)
        if folders:
            inside = ",".join(folder.removeprefix(self.path(layer, name) + "/") for folder in folders)
            source = f"parquet.`{self.path(layer, name)}/{'{' + inside + '}' if len(folders) > 1 else inside}`"
            columns = ", ".join(f"`{field.name}`" for field in schema.fields)
            statement = f"SELECT {columns} FROM {source}"
        else:
            columns = ", ".join(f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`" for field in schema.fields)
            statement = f"SELECT {columns} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {statement}")

    def register_all(self) -> list[tuple[str, str]]:
        """Make every stored table readable by name, as a new session needs it; return their names."""
        found = [(layer, name) for layer in LAYERS for name in self._children(f"{self.root}/{layer}") if self.exists(layer, name)]
        for layer, name in found:
            self.register(layer, name)
        return found

    # -- what is stored --
    def _complete(self, layer: str, name: str, start: str) -> list[str]:
        """Names of a table's finished folders that begin with ``start``."""
        fs, pattern = self._fs_path(f"{self.path(layer, name)}/{start}*/_SUCCESS")
        return sorted(status.getPath().getParent().getName() for status in fs.globStatus(pattern) or [])

    def runs(self, layer: str, name: str) -> list[str]:
        """The folders of the runs that added to a history; of a run written again, the last."""
        last: dict[str, int] = {}
        for folder in self._complete(layer, name, "run="):
            run, _, turn = folder.rpartition(".")
            last[run] = max(last.get(run, 0), int(turn))
        return [f"{run}.{turn}" for run, turn in sorted(last.items())]

    def _next_turn(self, layer: str, name: str, run: str) -> str:
        """A new folder for a run, above those of stopped writes."""
        turns = [int(n.rpartition(".")[2]) for n in self._children(self.path(layer, name)) if n.startswith(f"run={run}.")]
        return f"{self.path(layer, name)}/run={run}.{max(turns, default=-1) + 1}"

    def _next(self, layer: str, name: str, kind: str) -> str:
        """A new version folder; its number is above those of stopped writes, which stay unread."""
        started = [int(n[1:]) for n in self._children(self.path(layer, name)) if n[0] in "vu" and n[1:].isdigit()]
        return f"{kind}{max(started, default=0) + 1:08d}"

    def parts(self, layer: str, name: str) -> tuple[int, dict[int, str]] | None:
        """How many parts a merged table is cut into, and each part's current folder; None for other tables."""
        versions = self._complete(layer, name, "v")
        count = self.read_marker(f"{self.path(layer, name)}/_parts/{versions[-1]}") if versions else ""
        if not count:
            return None
        updates = [n for n in self._complete(layer, name, "u") if n[1:] > versions[-1][1:]]
        folders = {}
        for version in (versions[-1], *updates):
            for child in self._children(f"{self.path(layer, name)}/{version}"):
                if child.startswith(f"{PART}="):
                    folders[int(child.removeprefix(f"{PART}="))] = f"{self.path(layer, name)}/{version}/{child}"
        return int(count.partition(" ")[0]), folders

    def current(self, layer: str, name: str) -> tuple[list[str], T.StructType]:
        """The folders that hold a table's current rows, and its schema."""
        path = self.path(layer, name)
        if cut := self.parts(layer, name):
            version = self._complete(layer, name, "v")[-1]
            text = self.read_marker(f"{path}/_parts/{version}").partition(" ")[2]
            return [folder for _, folder in sorted(cut[1].items())], T.StructType.fromJson(json.loads(text))
        folders = [f"{path}/{n}" for n in self._complete(layer, name, "v")[-1:] or self.runs(layer, name)]
        if not folders:
            raise FileNotFoundError(f"there is no table {layer}.{name} below {self.root}")
        return folders, self.spark.read.parquet(folders[-1]).schema

    def exists(self, layer: str, name: str) -> bool:
        return bool(self._complete(layer, name, "v") or self.runs(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        """The current rows of a table."""
        folders, schema = self.current(layer, name)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    # -- writing --
    def append(self, df: DataFrame, layer: str, name: str, run: str | None = None) -> bool:
        """Add rows to a history, creating it if absent.

        A run with a name adds its rows once: if it has finished before,
        nothing is written and the result is False.
        """
        run = run or uuid.uuid4().hex
        if any(done.startswith(f"run={run}.") for done in self.runs(layer, name)):
            return False
        self._write(df, self._next_turn(layer, name, run))
        self.register(layer, name)
        return True

    def rewrite_run(self, layer: str, name: str, run: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Put changed rows in the place of those that a run has added."""
        folder = next(done for done in self.runs(layer, name) if done.startswith(f"run={run}."))
        self._write(change(self.spark.read.parquet(f"{self.path(layer, name)}/{folder}")), self._next_turn(layer, name, run))
        self.register(layer, name)

    def _write(self, df: DataFrame, folder: str, *partitions: str) -> None:
        df.write.mode("errorifexists").partitionBy(*partitions).parquet(folder)
        self._made.add(folder)

    @contextmanager
    def kept(self, df: DataFrame) -> Iterator[DataFrame]:
        """``df``, written once and read back, for steps that read it several times; it is deleted afterwards."""
        folder = f"{self.root}/_work/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        try:
            yield self.spark.read.schema(df.schema).parquet(folder)
        finally:
            fs, p = self._fs_path(folder)
            fs.delete(p, True)

    def replace(self, df: DataFrame, layer: str, name: str) -> str:
        """Write ``df`` as the next version of a table and make it current."""
        target = f"{self.path(layer, name)}/{self._next(layer, name, 'v')}"
        self._write(df, target)
        self.register(layer, name)
        return target

    def write_parts(self, df: DataFrame, layer: str, name: str, part: Column, count: int, whole: bool) -> None:
        """Write rows by the part they belong to: the ``whole`` table, or the parts that take the place of older ones."""
        version = self._next(layer, name, "v" if whole else "u")
        if whole:
            self.write_marker(f"{self.path(layer, name)}/_parts/{version}", f"{count} {df.schema.json()}")
        self._write(df.withColumn(PART, part).hint("rebalance", PART), f"{self.path(layer, name)}/{version}", PART)
        self.register(layer, name)

    def replace_many(self, items: list[tuple[DataFrame, str, str]], parallel: int = 4) -> None:
        """Replace several independent tables, submitting their Spark jobs side by side.

        Each write is its own Spark job; running them from a few threads
        lets the scheduler fill cores a single job leaves idle (for example
        while one job's last tasks finish).
        """
        if len(items) <= 1 or parallel <= 1:
            for df, layer, name in items:
                self.replace(df, layer, name)
            return
        with ThreadPoolExecutor(max_workers=min(parallel, len(items))) as pool:
            for future in [pool.submit(self.replace, df, layer, name) for df, layer, name in items]:
                future.result()

    def drop_superseded(self, layer: str, name: str, keep: int = 0) -> list[str]:
        """Delete the folders of a table that hold no current rows; return those that must be deleted elsewhere.

        The latest ``keep`` of them stay, for readers that are still at work on them.

        Only folders that this process has written are deleted.  Those of
        earlier ones, and of stopped writes, are left to the storage's owner.
        """
        path, left = self.path(layer, name), []
        used = self.current(layer, name)[0]
        folders = [f"{path}/{child}" for child in self._children(path) if child[0] in "vur"]
        unused = [folder for folder in folders if not any(f"{now}/".startswith(f"{folder}/") for now in used)]
        for folder in unused[: len(unused) - keep] if keep else unused:
            if folder in self._made:
                fs, p = self._fs_path(folder)
                fs.delete(p, True)
                self._made.discard(folder)
            else:
                left.append(folder)
        return left

"""Place records in shards through a fixed number of virtual slots.

A record's id hashes to one of a few thousand slots, and a small versioned map
says which shard holds each slot.  Adding a shard or evening out the load edits
the map: only the records of the moved slots change their shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import Scratch

SLOTS = 4096


def slot_of(id_col: str, slots: int = SLOTS) -> Column:
    """The virtual slot of an id; a null id has one too."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit(""))), F.lit(slots)).cast("int")


def new_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of a map: ``version``, ``slot`` and ``shard``, the slots dealt out in turn."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    return spark.range(slots).select(F.lit(1).alias("version"), F.col("id").cast("int").alias("slot"), (F.col("id") % shards).cast("int").alias("shard"))


def add_shard(slot_map: DataFrame) -> DataFrame:
    """The next version, with one more shard, which takes an equal part of every other shard's slots.

    The edit depends on the map alone, so an id and the number of shards say
    where a record is.
    """
    shards = F.max("shard").over(Window.partitionBy()) + 1
    place = F.row_number().over(Window.partitionBy("shard").orderBy("slot"))
    moved = slot_map.select("version", "slot", "shard", shards.alias("_shards"), place.alias("_place"))
    return moved.select((F.col("version") + 1).alias("version"), "slot", F.when(F.col("_place") % (F.col("_shards") + 1) == 0, F.col("_shards")).otherwise(F.col("shard")).cast("int").alias("shard"))


def slot_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Rows and bytes in each slot: ``slot``, ``rows`` and ``bytes``; slots without rows are absent."""
    return docs.groupBy(slot_of(id_col, slots).alias("slot")).agg(F.count("*").alias("rows"), F.sum(record_bytes(text_col)).alias("bytes"))


def record_bytes(text_col: str) -> Column:
    """Bytes of a text in UTF-8 and a line end; a null text has the line end only."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1


def rebalance(slot_map: DataFrame, loads: DataFrame) -> DataFrame:
    """The next version, with slots moved from shards above the mean load to those below it.

    ``loads`` is what ``slot_bytes`` returns.  An overfull shard gives away its
    last slots as long as it stays at or above the mean, passing over those
    too large for that; laid end to end, they fill the same share of every
    other shard's gap.  A further call evens out what large slots have left.
    """
    by_shard = Window.partitionBy("shard")
    filled = slot_map.join(loads.select("slot", "bytes"), "slot", "left").withColumn("bytes", F.coalesce("bytes", F.lit(0)))
    mean = F.sum("bytes").over(Window.partitionBy()) / (F.max("shard").over(Window.partitionBy()) + 1)
    filled = filled.select("slot", "shard", "bytes", (F.sum("bytes").over(by_shard) - mean).alias("_over"))
    movable = (F.col("bytes") > 0) & (F.col("bytes") <= F.col("_over"))
    running = F.sum(F.when(movable, F.col("bytes"))).over(by_shard.orderBy(F.col("slot").desc()))
    filled = filled.withColumn("_given", running)
    giving = movable & (F.col("_given") <= F.col("_over"))
    line = Window.orderBy("slot")
    moving = filled.where(giving).select("slot", ((F.sum("bytes").over(line) - F.col("bytes") / 2) / F.sum("bytes").over(Window.partitionBy())).alias("_middle"))
    gaps = filled.groupBy("shard").agg((-F.min("_over")).alias("_gap")).where("_gap > 0")
    end, total = F.sum("_gap").over(Window.orderBy("shard")), F.sum("_gap").over(Window.partitionBy())
    gaps = gaps.select(F.col("shard").alias("_to"), (end / total).alias("_end")).withColumn("_start", F.lag("_end", 1, 0.0).over(Window.orderBy("_to")))
    target = moving.join(F.broadcast(gaps), (F.col("_middle") <= F.col("_end")) & (F.col("_middle") > F.col("_start"))).select("slot", "_to")
    return slot_map.join(target, "slot", "left").select((F.col("version") + 1).alias("version"), "slot", F.coalesce("_to", "shard").cast("int").alias("shard"))


def save_map(slot_map: DataFrame, path: str) -> None:
    """Add a map's version to the table at ``path``; earlier versions stay."""
    slot_map.coalesce(1).write.mode("append").partitionBy("version").parquet(path)


def map_by_bytes(docs: DataFrame, shards: int, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A map that evens out the bytes of ``docs`` over the shards, stored at ``path`` and read back.

    Version 1 deals the slots out in turn; versions 2 and 3 move slots from
    overfull shards to the others, first mostly large ones, then small ones.
    A single slot is never split, so one text longer than a shard's fair share
    still makes its shard the largest.
    """
    spark = docs.sparkSession
    loads = Scratch(spark, "slots").store(slot_bytes(docs, id_col, text_col), "bytes")
    save_map(new_map(spark, shards), path)
    for version in (1, 2):
        save_map(rebalance(load_map(spark, path, version), loads), path)
    return load_map(spark, path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of a stored map, the latest by default."""
    stored = spark.read.schema("slot int, shard int, version int").parquet(path)
    wanted = stored.agg(F.max("version")).first()[0] if version is None else version
    return stored.where(F.col("version") == wanted).select("version", "slot", "shard")


def place(docs: DataFrame, slot_map: DataFrame, id_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` to every row, without a shuffle; older columns of these names go.

    The map has one row for each slot, at most a few thousand, and is
    broadcast.  Rows with equal ids share a shard.
    """
    held = slot_map.select(F.col("slot").alias("virtual_slot"), "shard")
    rows = docs.withColumn("virtual_slot", slot_of(id_col, slots)).drop("shard")
    own = [F.col(f"`{name}`") for name in docs.columns if name not in ("virtual_slot", "shard")]
    return rows.join(F.broadcast(held), "virtual_slot").select(*own, "virtual_slot", "shard")


def positions(placed: DataFrame, order: list[str]) -> DataFrame:
    """Add ``slot``: each row's place in its shard's file, from 0 without gaps; an older column of this name goes.

    Rows are numbered within their virtual slot, in parallel, and start where
    the shard's earlier virtual slots end.
    """
    counts = placed.groupBy("shard", "virtual_slot").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("rows")
    number = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    started = placed.drop("slot").join(F.broadcast(counts.select("virtual_slot", before.alias("slot"))), "virtual_slot")
    return started.withColumn("slot", (F.col("slot") + number).cast("long"))


SHARDS = 8


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in eight shards, and its shard once there are nine."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = docs.select("doc_id", record_bytes("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    first = new_map(spark, SHARDS)
    placed = positions(place(rows, first), ["doc_id", "text_crc32"])
    grown = place(placed.withColumnRenamed("shard", "_first"), add_shard(first))
    return grown.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("_first").alias("shard"), "slot", F.col("shard").alias("grown_shard"), "virtual_slot")

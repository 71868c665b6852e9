"""A Merkle manifest of a dataset: one digest vouches for every row, and each row can prove its place.

Rows become leaves, ordered by id within their group; every ``fanout``
consecutive digests are hashed into one until a group has one digest left, and
the groups' digests are hashed into the root in the same way.

Leaves are cut into aligned blocks.  A block keeps each level of its part of
the tree as one string of hexadecimal digests, so a parent is the hash of a
substring of fixed width, and the siblings of a node are the substrings on
either side of it.  The blocks' last digests are the leaves of the next, much
smaller tree.  No task holds more than a block, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.storage import Scratch

DIGEST = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A block covers this many levels of the tree, at most.
LEVELS = 8
SIBLINGS = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """The leaf of a row: its values, each with its length in bytes in front, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def folded(digest: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings; it is the manifest's own only for an unchanged row."""
    return F.aggregate(siblings, digest, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof(siblings: Column) -> Column:
    """All sibling digests of a leaf as one string, from the lowest level up and left to right."""
    return F.array_join(F.transform(siblings, lambda run: F.concat(run["before"], run["after"])), "")


def _numbered(rows: DataFrame, scratch: Scratch, name: str, *order: str) -> DataFrame:
    """Adds ``at``, the row's place in the order of all rows, without bringing them together."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    ranged = scratch.store(ranged.withColumns({"_part": F.shiftright("_place", 33), "_place": F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))}), name)
    # One row for each partition.
    parts = ranged.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    return ranged.join(parts, "_part").withColumn("at", F.col("_before") + F.col("_place")).drop("_part", "_place", "_before")


def _climb(nodes: DataFrame, scratch: Scratch, name: str, fanout: int) -> DataFrame:
    """Adds ``siblings`` and ``top``, the digest that is left, to nodes with ``tree``, ``at``, ``of`` and ``digest``.

    ``at`` counts from 0 within a tree and ``of`` is the number of its nodes.
    """
    levels = max(1, int(LEVELS / max(1, (fanout - 1).bit_length())))
    block, width = fanout**levels, fanout * DIGEST
    own = [column for column in nodes.columns if column not in ("tree", "of")]
    blocks = nodes.groupBy("tree", "of", F.expr(f"at div {block}").alias("_block")).agg(F.array_sort(F.collect_list(F.struct("at", *(c for c in own if c != "at")))).alias("_nodes"))
    first = F.array_join(F.transform("_nodes", lambda node: node["digest"]), "")

    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
        return F.array_join(F.transform(runs, lambda run: F.sha2(F.substring(level, run * width + 1, F.lit(width)), 256)), "")

    # A tree of one block ends with one digest; a block of a larger tree passes all its levels.
    def next_level(done: Column, _: Column) -> Column:
        last = F.element_at(done, -1)
        ended = (F.col("of") <= block) & (F.length(last) == DIGEST)
        return F.when(ended, done).otherwise(F.concat(done, F.array(parents(last))))

    blocks = scratch.store(blocks.withColumn("_levels", F.aggregate(F.sequence(F.lit(1), F.lit(levels)), F.array(first), next_level)), name)

    def run_of(level: Column, height: Column) -> Column:
        node = F.floor((F.col("_node.at") % block) / F.pow(F.lit(fanout), height)).cast("int")
        start = F.floor(node / fanout).cast("int") * width
        here = node * DIGEST
        return F.struct(
            F.substring(level, start + 1, here - start).alias("before"),
            F.substring(level, here + DIGEST + 1, start + width - here - DIGEST).alias("after"),
        )

    below = F.slice("_levels", 1, F.size("_levels") - 1)
    placed = blocks.select("tree", "of", "_block", "_levels", F.explode("_nodes").alias("_node"))
    placed = placed.select("tree", "of", "_block", *(F.col(f"_node.{c}").alias(c) for c in own), F.transform(below, run_of).alias("siblings"), F.element_at("_levels", -1).alias("top"))
    if not blocks.where(F.col("of") > block).head(1):
        return placed.drop("_block")
    higher = blocks.where(F.col("of") > block).select("tree", F.ceil(F.col("of") / block).alias("of"), F.col("_block").alias("at"), F.element_at("_levels", -1).alias("digest"))
    higher = _climb(higher, scratch, f"{name}-above", fanout).select("tree", F.col("at").alias("_block"), F.col("siblings").alias("_above"), F.col("top").alias("_top"))
    higher = scratch.store(higher, f"{name}-tops")
    joined = placed.join(higher, ["tree", "_block"], "left")
    return joined.withColumns({"siblings": F.concat("siblings", F.coalesce("_above", F.array().cast(SIBLINGS))), "top": F.coalesce("_top", "top")}).drop("_block", "_above", "_top")


def with_proofs(rows: DataFrame, digest_col: str = "leaf", group_col: str = "lang", id_col: str = "doc_id", fanout: int = 2) -> DataFrame:
    """Add ``subroot``, ``root`` and ``siblings`` to rows that carry their leaf digest.

    Groups are ordered bytewise, the null group first, and rows in a group by
    id, null ids first; rows equal in id by their digest.  Each row gives one
    row with all its columns, repeated rows included, and an empty table gives
    an empty one.  ``siblings`` lists what :func:`folded` needs for each level.
    Every column is carried through two shuffles, so leave texts out.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    kept = F.struct(*(F.col(f"`{name}`") for name in rows.columns)).alias("row")
    leaves = scratch.store(rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"), kept), "leaves")
    leaves = _numbered(leaves, scratch, "ordered", "group", "id", "digest").drop("id")
    groups = scratch.store(leaves.groupBy("group").agg(F.min("at").alias("tree"), F.count("*").alias("of")), "groups")
    same = groups.withColumnRenamed("group", "_group")
    leaves = leaves.join(same, F.col("group").eqNullSafe(F.col("_group"))).select("tree", "of", (F.col("at") - F.col("tree")).alias("at"), "digest", "row")
    leaves = scratch.store(_climb(leaves, scratch, "blocks", fanout), "proofs")
    for table in ("leaves", "ordered", "blocks"):
        scratch.drop(table)
    # The groups' digests are the leaves of the last tree; ``tree`` has their order.
    tops = leaves.where("at = 0").select(F.col("tree").alias("group"), F.col("top").alias("digest"))
    tops = _numbered(tops, scratch, "subroots", "group").select(F.lit(0).alias("tree"), F.lit(groups.count()).alias("of"), "at", "digest", "group")
    tops = _climb(tops, scratch, "top", fanout).select(F.col("group").alias("tree"), F.col("siblings").alias("_above"), F.col("top").alias("root"))
    tops = scratch.store(tops, "roots")
    found = leaves.join(tops, "tree")
    return found.select("row.*", F.col("top").alias("subroot"), "root", F.concat("siblings", "_above").alias("siblings"))


def manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, group_col: str = "lang", id_col: str = "doc_id", fanout: int = 2) -> DataFrame:
    """The manifest of a table: ``id_col``, ``leaf``, ``subroot``, ``root`` and ``siblings`` of every row.

    The leaf covers ``fields``; null and empty values have different digests.
    """
    leaves = docs.select(F.col(id_col), F.col(group_col).alias("_group"), row_digest(*(F.col(f"`{name}`") for name in fields)).alias("leaf"))
    return with_proofs(leaves, "leaf", "_group", id_col, fanout).drop("_group")

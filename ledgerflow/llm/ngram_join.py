"""Link texts whose sets of word n-grams are similar, by vertical partitioning.

All n-grams have one global order, rare ones first, which pivots cut into
fragments that hold equally many.  The overlaps of two sets are counted in each
fragment separately, by different tasks, and summed for each pair.

Pairs that are worth counting share one of their first n-grams in the global
order.  They are compared only if enough n-grams follow the shared one, and if
the sets' parity bitmaps differ in no more bits than similar sets can; neither
test loses a similar pair.

Equal sets count once.  A family of thousands of near copies has millions of
similar pairs, of which its component needs few: each set is first compared
with a few centres, and after that only sets of different components whose
first fragments meet are.  So every link between components is found, and no group
is expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.components import connect
from ledgerflow.llm.storage import Scratch, settings
from ledgerflow.llm.substrings import RunHashes, hash_words, row_key
from ledgerflow.llm.totals import add_up
from ledgerflow.llm.words import WordTable, blocks, sums

GRAM_WORDS = 5
PERCENT = 80
FRAGMENTS = 4
CENTRES = 8
# Each bit tells whether an odd number of a set's n-grams falls on it.
PARITY_BITS = 1024
# At most so many keys of 24 bytes are broadcast.
BROADCAST_KEYS = 1_000_000
# N-gram frequencies are counted in this many bins.  More bins tell common
# n-grams apart in larger corpora; results do not depend on the number.
BINS = 1 << 20
# Spark's runtime Bloom filter drops rows that a join does not want before it
# shuffles them.  It needs a condition on the wanted keys, and by default large inputs.
PRUNING = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
}


class GramReader:
    """The distinct n-grams of blocks of texts, in the global order."""

    def __init__(self, size: int, levels: np.ndarray | None = None) -> None:
        self.size, self.levels = size, levels
        self.table = WordTable(hash_words)

    def __call__(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """N-grams of all texts, and how many each text has."""
        own = [text.encode("utf-8").lower().split() for text in texts]
        counts = np.array([len(words) for words in own], np.int64)
        runs = RunHashes(self.table([word for words in own for word in words]))
        first = np.cumsum(counts) - counts
        many = np.where(counts > 0, np.maximum(counts - self.size + 1, 1), 0)
        text = np.repeat(np.arange(len(counts)), many)
        starts = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + first[text]
        grams = runs(starts, np.minimum(counts, self.size)[text])
        if self.levels is not None:
            grams = (self.levels[_bin(grams)].astype(np.uint64) << np.uint64(55)) | (grams >> np.uint64(9))
        order = np.lexsort((grams, text))
        grams, text = grams[order], text[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
        return grams[new], np.bincount(text[new], minlength=len(counts))


def _bin(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(9)) & np.uint64(BINS - 1)


def frequency_levels(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The global order: a rank from 0 to 255 for each bin of n-grams, by the number of texts that hold them, and pivots.

    The pivots cut the order into ``FRAGMENTS`` parts with about as many n-grams each.
    """

    def count(frames: Iterator[pd.DataFrame]) -> np.ndarray:
        reader, total = GramReader(size), np.zeros(BINS)
        for rows in blocks(frames, "text"):
            total += np.bincount(_bin(reader(rows["text"])[0]).astype(np.int64), minlength=BINS)
        return total

    counts = add_up(texts.select("text"), count, BINS)
    levels = np.minimum(4 * np.log2(counts + 1), 255).astype(np.uint8)
    so_far = np.concatenate([[0.0], np.cumsum(np.bincount(levels, weights=counts, minlength=256))])
    # Within a level n-grams lie evenly, in the order of their hashes.
    at = np.interp(np.arange(1, FRAGMENTS) / FRAGMENTS * max(so_far[-1], 1), so_far, np.arange(257))
    return levels, (at * float(1 << 55)).astype(np.uint64)


def parities(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The parity bitmap of each set, as rows of 64-bit numbers."""
    at = np.repeat(np.arange(len(counts)), counts) * PARITY_BITS + (grams & np.uint64(PARITY_BITS - 1)).astype(np.int64)
    odd = np.bincount(at, minlength=len(counts) * PARITY_BITS).reshape(-1, PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8), axis=1).view(np.int64)


def _may_suffice(shared: str, a: str, b: str, percent: int) -> Column:
    """Whether sets that share so much of their first fragments can be similar.

    What lies behind the first fragment of the set whose fragment ends first
    can add no more than its size.
    """
    behind = F.ceil(F.greatest(a, b) * percent / 100) - 1
    return (F.col(shared) + behind) * (100 + percent) >= percent * (F.col(a) + F.col(b))


def _similar_sizes(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _can_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two sets, of which one n-gram is known to be shared, can be similar if it is their first one.

    Columns end in ``a`` and ``b``: the size ``n``, the place ``at`` of the
    n-gram in the set's order, and ``bits``, the parity bitmap.
    """
    n_a, n_b = F.col(f"n{a}"), F.col(f"n{b}")
    shared = F.floor((percent * (n_a + n_b) + 99 + percent) / (100 + percent))
    follow = F.least(n_a - F.col(f"at{a}"), n_b - F.col(f"at{b}"))
    differ = reduce(Column.__add__, (F.bit_count(F.col(f"bits{a}")[i].bitwiseXOR(F.col(f"bits{b}")[i])) for i in range(PARITY_BITS // 64)))
    return (follow >= shared) & (differ <= n_a + n_b - 2 * shared)


def _components(docs: DataFrame, scratch: Scratch, percent: int, size: int, id_col: str, text_col: str) -> DataFrame:
    """Each row's ``id``, ``key``, number of n-grams ``n``, and ``root``, the least set of its component."""
    texts = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    order = docs.sparkSession.sparkContext.broadcast(frequency_levels(texts, size))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = GramReader(size, order.value[0])
        for rows in blocks(frames, "text"):
            grams, counts = reader(rows["text"])
            mixed = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            names = sums((mixed ^ (mixed >> np.uint64(32))).view(np.int64), counts)
            first = np.cumsum(counts) - counts
            lengths = np.where(counts > 0, counts - -(-counts * percent // 100) + 1, 0)
            yield rows[["id", "key"]].assign(set=names, n=counts, bits=list(parities(grams, counts)), first=[grams[a : a + n].view(np.int64) for a, n in zip(first, lengths, strict=True)])

    def fragments_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, pivots = GramReader(size, order.value[0]), order.value[1]
        for rows in blocks(frames, "text"):
            grams, counts = reader(rows["text"])
            cut = [part.view(np.int64) for own in np.split(grams, np.cumsum(counts)[:-1]) for part in np.split(own, np.searchsorted(own, pivots))]
            yield pd.DataFrame({"set": np.repeat(rows["set"].to_numpy(), FRAGMENTS), "fragment": np.tile(np.arange(FRAGMENTS), len(rows)), "grams": cut})

    own = T.StructType([texts.schema["id"], *(T.StructField(name, T.LongType()) for name in ("key", "set", "n")), *(T.StructField(name, T.ArrayType(T.LongType())) for name in ("bits", "first"))])
    described = scratch.store(texts.mapInPandas(describe, own), "described")
    rows = scratch.store(described.select("id", "key", "set", "n"), "rows")
    sets = scratch.store(described.where("n > 0").groupBy("set", "n").agg(F.min(F.struct("key", "bits", "first")).alias("_one")).select("set", "n", "_one.*"), "sets")

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs of sets that are similar; ``pairs`` is stored and has ``a``, ``b``, ``n_a`` and ``n_b``."""
        used = pairs.select(F.col("a").alias("set")).unionByName(pairs.select(F.col("b").alias("set"))).distinct()
        keys = scratch.store(sets.join(used, "set").select("key", "set", "n"), f"{name}-keys")
        # Few keys go to the texts; texts are shuffled only to meet many.
        wanted = F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys.where("n > 0")
        with settings(docs.sparkSession, PRUNING):
            parts = texts.select("key", "text").join(wanted, "key").select("set", "text").mapInPandas(fragments_of, "set long, fragment int, grams array<long>")
            parts = scratch.store(parts, f"{name}-fragments")
        left, right = (parts.select(F.col("set").alias(side), "fragment", F.col("grams").alias(f"_{side}")) for side in "ab")
        overlaps = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "n_a", "n_b", "fragment", F.size(F.array_intersect("_a", "_b")).alias("_shared"))
        # Rows that are equal in id and text give a set, and so an overlap, more than once.
        total = overlaps.distinct().groupBy("a", "b", "n_a", "n_b").agg(F.sum("_shared").alias("_shared"))
        found = scratch.store(total.where(100 * F.col("_shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("_shared"))).select("a", "b"), f"{name}-links")
        scratch.drop(f"{name}-fragments")
        return found

    scratch.drop("described")
    index = sets.select("set", "n", F.posexplode("first").alias("at", "gram"))
    # Most n-grams are in one set only; they are left out first.
    common = scratch.store(index.groupBy("gram").count().where("count > 1"), "common")
    with settings(docs.sparkSession, PRUNING):
        shared = scratch.store(index.join(common.where("count > 1").select("gram"), "gram"), "shared")
    centres = scratch.store(shared.groupBy("gram").agg(F.min(F.struct("set", "n")).alias("_centre")).select("gram", F.col("_centre.set").alias("centre"), F.col("_centre.n").alias("n_centre")), "centres")
    votes = shared.join(centres, "gram").where((F.col("set") != F.col("centre")) & _similar_sizes("n", "n_centre", percent)).groupBy("set", "n", "centre", "n_centre").count()
    stars = votes.where(_may_suffice("count", "n", "n_centre", percent)).select(F.col("set").alias("a"), F.col("centre").alias("b"), F.col("n").alias("n_a"), F.col("n_centre").alias("n_b"))
    near = connect(similar(scratch.store(stars, "star-pairs"), "stars"), scratch, "near")
    scratch.drop("common")
    scratch.drop("centres")

    def in_several_parts(tied: DataFrame, name: str) -> DataFrame:
        """The shared n-grams of sets in different components, with these as ``part``."""
        placed = shared.join(tied.withColumnRenamed("node", "set"), "set", "left").select("gram", "set", "n", "at", F.coalesce("root", "set").alias("part"))
        placed = scratch.store(placed, f"{name}-placed")
        several = scratch.store(placed.groupBy("gram").agg(F.min("part").alias("_low"), F.max("part").alias("_high")).where("_low < _high").select("gram"), f"{name}-grams")
        found = scratch.store(placed.join(several, "gram"), name)
        scratch.drop(f"{name}-placed")
        return found

    # A centre can be unlike much of its family, so some more are tried.
    apart = in_several_parts(near, "apart")
    tried = [F.min(F.struct(F.xxhash64(F.lit(at), "set").alias("_draw"), "set", "n", "part")) for at in range(CENTRES)]
    centres = F.array_distinct(F.transform(F.array(*tried), lambda c: F.struct(c["set"].alias("set"), c["n"].alias("n"), c["part"].alias("part"))))
    centres = scratch.store(apart.groupBy("gram").agg(centres.alias("centres")), "more-centres")
    met = apart.join(centres, "gram").select("set", "n", "part", F.explode("centres").alias("c")).where(F.col("part") != F.col("c.part"))
    met = met.select(F.array_sort(F.array(F.struct("set", "n"), F.struct("c.set", "c.n"))).alias("_pair")).groupBy("_pair").count()
    met = met.select(*(F.col("_pair")[at][name].alias(f"{kind}{side}") for at, side in enumerate("ab") for name, kind in (("set", ""), ("n", "n_"))), "count")
    pairs = scratch.store(met.where(_similar_sizes("n_a", "n_b", percent) & _may_suffice("count", "n_a", "n_b", percent)).drop("count"), "more-pairs")
    links = similar(pairs, "more")
    near = connect(near.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links), scratch, "nearer")
    scratch.drop("apart")
    scratch.drop("more-centres")

    # Whatever else is linked lies in different components by now.
    # Each set gets its bitmap once, not once for each of its n-grams.
    whole = in_several_parts(near, "open").groupBy("set", "n", "part").agg(F.collect_list(F.struct("gram", "at")).alias("_grams"))
    apart = whole.join(sets.select("set", "bits"), "set").select("set", "n", "part", "bits", F.inline("_grams"))
    apart = scratch.store(apart, "open-sets")
    a, b = (apart.select("gram", F.col("set").alias(side), *(F.col(name).alias(f"{name}_{side}") for name in ("n", "at", "bits", "part"))) for side in "ab")
    met = a.join(b, "gram").where((F.col("part_a") < F.col("part_b")) & _can_be_similar("_a", "_b", percent))
    cross = similar(scratch.store(met.select("a", "b", "n_a", "n_b").distinct(), "cross-pairs"), "cross")
    final = connect(near.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(cross), scratch, "final")

    grouped = rows.join(final.withColumnRenamed("node", "set"), "set", "left")
    grouped = scratch.store(grouped.select("id", "key", "n", F.coalesce("root", "set").alias("root")), "grouped")
    for table in ("rows", "sets", "shared", "open", "open-sets"):
        scratch.drop(table)
    return grouped


def link_similar(docs: DataFrame, percent: int = PERCENT, size: int = GRAM_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sizes and components of all texts: ``id_col``, ``n_shingles`` and ``component_id``.

    Two texts are linked if their sets of distinct n-grams share at least
    ``percent`` of their union; a component's id is its least text id.  Only A
    to Z are lower-cased.  A text with fewer words than an n-gram has them all
    as its one n-gram.  Null texts and texts without words have 0 n-grams and
    are linked with nothing, and a null id never names a component that has
    another.  Each row gives one row.
    """
    scratch = Scratch(docs.sparkSession, "ngrams")
    grouped = _components(docs, scratch, percent, size, id_col, text_col)
    names = grouped.where("n > 0").groupBy("root").agg(F.min("id").alias("_least"), F.count("*").alias("_texts")).where("_texts > 1")
    names = scratch.store(names.select(F.col("root").alias("_root"), "_least"), "names")
    out = grouped.join(names, (F.col("root") == F.col("_root")) & (F.col("n") > 0), "left")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("_least", "id").alias("component_id"))


def one_of_each(docs: DataFrame, percent: int = PERCENT, size: int = GRAM_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each component, that with the least id, with all its columns.

    Texts without words stay, but rows equal in id and text count as one.
    """
    grouped = _components(docs, Scratch(docs.sparkSession, "ngrams"), percent, size, id_col, text_col)
    group = F.when(F.col("n") > 0, F.col("root")).otherwise(F.col("key"))
    kept = grouped.groupBy((F.col("n") > 0).alias("_full"), group.alias("_group")).agg(F.min(F.struct(F.isnull("id").alias("_none"), "id", "key"))["key"].alias("key"))
    own = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    rows = docs.select(own, row_key(id_col, text_col).alias("key")).join(kept.select("key"), "key", "left_semi")
    return rows.dropDuplicates(["key"]).select("row.*")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's component of near duplicates."""
    return link_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"))

"""Remove long passages that occur more than once in a corpus: seed and extend.

Every window of ``LENGTH`` words holds an anchor: its k-gram with the least
hash.  Equal windows have equal anchors, so documents are joined on anchors,
and only where an anchor is found again is the text around it compared.  First
the whole stretch whose windows share the anchor is compared; if it is found
again, all its windows are.  Where an anchor has several surroundings, the
match ends nearby, and one copy of each surrounding is extended window by
window.  Overlapping repeated windows join into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from ledgerflow.llm.storage import Scratch
from ledgerflow.llm.words import WordTable, blocks, split_words

LENGTH = 35
ANCHOR_WORDS = 8
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


class RunHashes:
    """64-bit hashes of any runs of consecutive words, from one pass over their hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        powers = np.full(len(hashes) + 1, BASE, np.uint64)
        powers[0] = 1
        back = np.full(len(hashes) + 1, INVERSE, np.uint64)
        back[0] = 1
        self.back = np.cumprod(back)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(powers)[:-1])])

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        mixed = (self.sums[starts + lengths] - self.sums[starts]) * self.back[starts]
        mixed ^= mixed >> np.uint64(31)
        return mixed * np.uint64(0xBF58476D1CE4E5B9)


def find_anchors(hashes: np.ndarray, counts: np.ndarray, length: int, k: int) -> pd.DataFrame:
    """One row for each anchor: its text, first window, number of windows, hash, and the hash of all their words."""
    if len(hashes) < length:
        return pd.DataFrame({"text": [], "at": [], "windows": [], "anchor": [], "around": []}, dtype=np.int64)
    runs = RunHashes(hashes)
    grams = runs(np.arange(len(hashes) - k + 1), k)
    span = length - k + 1
    best = np.lib.stride_tricks.sliding_window_view(grams, span).argmin(axis=1) + np.arange(len(grams) - span + 1)
    text = np.repeat(np.arange(len(counts)), counts)
    windows = np.flatnonzero(text[: len(best)] == text[length - 1 :])
    best = best[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (best[1:] != best[:-1]) | (np.diff(windows) != 1)
    first = np.flatnonzero(new)
    many = np.diff(np.append(first, len(windows)))
    starts = windows[first]
    return pd.DataFrame({
        "text": text[starts], "at": starts - (np.cumsum(counts) - counts)[text[starts]], "windows": many,
        "anchor": grams[best[first]].view(np.int64), "around": runs(starts, many + length - 1).view(np.int64),
    })


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart by id and text; rows equal in both share a key and a result."""
    return F.xxhash64(F.col(id_col).cast("string"), F.col(text_col))


def repeats(docs: DataFrame, scratch: Scratch, length: int = LENGTH, k: int = ANCHOR_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of words whose every window of ``length`` words starts elsewhere too: ``key``, ``at``, ``words``."""
    texts = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))

    def anchors_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordTable(hash_words)
        for rows in blocks(frames, "text"):
            words, counts = split_words(rows["text"])
            found = find_anchors(table(words), counts, length, k)
            yield found.assign(key=rows["key"].to_numpy()[found["text"].to_numpy(dtype=np.int64)])[["key", "at", "windows", "anchor", "around"]]

    def windows_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordTable(hash_words)
        for rows in blocks(frames, "text"):
            words, counts = split_words(rows["text"])
            runs = RunHashes(table(words))
            sizes = rows["open"].map(len).to_numpy(dtype=np.int64)
            at, windows, copies = np.concatenate([*rows["open"].map(np.vstack), np.zeros((0, 3), np.int64)]).T
            first = np.cumsum(windows) - windows
            starts = np.repeat(at, windows) + np.arange(windows.sum()) - np.repeat(first, windows)
            offset = np.repeat(np.repeat(np.cumsum(counts) - counts, sizes), windows)
            yield pd.DataFrame({
                "window": runs(starts + offset, length).view(np.int64), "key": np.repeat(np.repeat(rows["key"].to_numpy(), sizes), windows),
                "at": starts, "copies": np.repeat(copies, windows),
            })

    anchors = scratch.store(texts.mapInPandas(anchors_of, "key long, at int, windows int, anchor long, around long"), "anchors")
    again = scratch.store(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "again")
    seeds = scratch.store(anchors.join(again, "anchor"), "seeds")
    scratch.drop("anchors")
    around = scratch.store(seeds.groupBy("anchor", "around").agg(F.count("*").alias("copies"), F.min(F.struct("key", "at", "windows")).alias("one")), "surroundings")
    whole = seeds.join(around.where("copies > 1").select("anchor", "around"), ["anchor", "around"]).select("key", "at", (F.col("windows") + length - 1).alias("words"))

    several = around.groupBy("anchor").count().where("count > 1").select("anchor")
    opened = around.join(several, "anchor").groupBy("one.key").agg(F.collect_list(F.array("one.at", "one.windows", "copies")).alias("open"))
    windows = scratch.store(texts.join(opened, "key").mapInPandas(windows_of, "window long, key long, at int, copies long"), "windows")
    found = scratch.store(windows.groupBy("window").agg(F.sum("copies").alias("copies")).where("copies > 1").select("window"), "found")
    parts = windows.where("copies = 1").join(found, "window").select("key", "at", F.lit(length).alias("words"))
    return whole.unionByName(parts)


def covered(spans: np.ndarray, words: int) -> np.ndarray:
    """Which of a text's words lie in a span; ``spans`` has their starts and lengths."""
    edges = np.zeros(words + 1, np.int64)
    np.add.at(edges, spans[:, 0], 1)
    np.add.at(edges, spans[:, 0] + spans[:, 1], -1)
    return np.cumsum(edges)[:-1] > 0


def remove_repeats(docs: DataFrame, length: int = LENGTH, k: int = ANCHOR_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without its repeated passages: ``id_col``, ``n_words``, ``n_removed`` and ``kept``.

    A word goes if it lies in a window of ``length`` words that starts
    anywhere else too, in this or another text; all copies go, the first
    included.  The words kept are joined by single spaces.  A null or empty
    text, and one shorter than a window, keeps its words.  Rows with equal id
    and text count as copies of each other.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    spans = repeats(docs, scratch, length, k, id_col, text_col).groupBy("key").agg(F.collect_set(F.array("at", "words")).alias("spans"))
    spans = scratch.store(spans, "spans")
    for name in ("windows", "seeds", "surroundings", "found", "again"):
        scratch.drop(name)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in blocks(frames, "text"):
            out = []
            for text, own in zip(rows["text"], rows["spans"], strict=True):
                words = text.encode("utf-8").split()
                kept = words
                if own is not None:
                    gone = covered(np.vstack(own), len(words))
                    kept = [word for word, out_of in zip(words, gone, strict=True) if not out_of]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8")))
            yield pd.concat([rows[["id"]].reset_index(drop=True), pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])], axis=1)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("key")).join(spans, "key", "left")
    schema = T.StructType([rows.schema["id"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])
    return rows.select("id", "text", "spans").mapInPandas(cut, schema).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and a checksum of the others."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

"""Score the quality of texts with supervised subword embeddings.

Every word, pair of neighbouring words and character n-gram of a word hashes
to a vector; a document is the average of its vectors, and a softmax over it
gives the classes' probabilities.  As the output is linear in the average, a
trained model is stored as one number per hash, and a word's own features are
added up once for each distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.words import WordTable, blocks, split_words, sums

BUCKETS = 1 << 17
GRAMS = (2, 3, 4, 5)
DIMENSIONS = 8
PRIME = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(47)


def _bucket(codes: np.ndarray) -> np.ndarray:
    return ((codes * PRIME) >> SHIFT).astype(np.int64)


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Which word each feature belongs to, and its bucket: whole words and character n-grams with word ends."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    letters = np.frombuffer(b"".join(b"<%b>" % word for word in words), np.uint8).astype(np.uint64) + np.uint64(1)
    owner = np.repeat(np.arange(len(words)), lengths)
    owners, buckets = [np.arange(len(words))], [_bucket(word_hashes(letters, lengths))]
    for n in GRAMS:
        if len(letters) < n:
            continue
        codes = np.full(len(letters) - n + 1, n, np.uint64)
        for at in range(n):
            codes = codes * np.uint64(263) + letters[at : len(letters) - n + 1 + at]
        inside = owner[: len(codes)] == owner[n - 1 :]
        owners.append(owner[: len(codes)][inside])
        buckets.append(_bucket(codes[inside]))
    return np.concatenate(owners), np.concatenate(buckets)


def word_hashes(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from its letters and their places."""
    place = np.arange(len(letters), dtype=np.uint64) - np.repeat((np.cumsum(lengths) - lengths).astype(np.uint64), lengths)
    mixed = (letters + place * np.uint64(257)) * PRIME
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return np.add.reduceat(mixed, np.cumsum(lengths) - lengths) if len(lengths) else np.zeros(0, np.uint64)


def pair_buckets(hashes: np.ndarray) -> np.ndarray:
    """Buckets of neighbouring words; a word that follows itself counts as the same pair for all words."""
    left, right = hashes[:-1], hashes[1:]
    return _bucket(np.where(left == right, np.uint64(1), left * np.uint64(3) + right))


def fit(texts: list[str], labels: list[int], epochs: int = 5, rate: float = 4.0, seed: int = 7) -> np.ndarray:
    """Train by stochastic gradient descent; returns each bucket's push towards class 1, the bias last."""
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    rows = []
    for text in texts:
        words = text.encode("utf-8").split()
        if words:
            buckets = np.concatenate([word_features(words)[1], pair_buckets(_hashes(words))])
            own, times = np.unique(buckets, return_counts=True)
            rows.append((own, (times / len(buckets)).astype(np.float32)[:, None]))
        else:
            rows.append((np.zeros(0, np.int64), np.zeros((0, 1), np.float32)))
    wanted = np.eye(2, dtype=np.float32)[np.array(labels, dtype=np.int64)]
    total = epochs * len(rows)
    for epoch in range(epochs):
        for done, at in enumerate(draw.permutation(len(rows))):
            own, share = rows[at]
            mean = (vectors[own] * share).sum(axis=0)
            scores = mean @ output + bias
            odds = np.exp(scores - scores.max())
            error = (odds / odds.sum() - wanted[at]) * rate * (1 - (epoch * len(rows) + done) / total) * 0.1
            back = output @ error
            output -= np.outer(mean, error)
            bias -= error
            vectors[own] -= share * back * 10
    push = output[:, 1] - output[:, 0]
    return np.append(vectors @ push, bias[1] - bias[0])


def _hashes(words: list[bytes]) -> np.ndarray:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return word_hashes(np.frombuffer(b"".join(words), np.uint8).astype(np.uint64), lengths)


class Scorer:
    """Probability of class 1 for blocks of texts."""

    def __init__(self, push: np.ndarray) -> None:
        self.push, self.bias = push[:-1], push[-1]
        self.hashes = np.zeros(0, np.uint64)
        self.table = WordTable(self._describe)

    def _describe(self, words: list[bytes]) -> np.ndarray:
        """Each word's summed push, number of features and hash."""
        owner, buckets = word_features(words)
        return np.column_stack([np.bincount(owner, self.push[buckets], len(words)), np.bincount(owner, minlength=len(words)), _hashes(words).view(np.float64)]) if words else np.zeros((0, 3))

    def __call__(self, texts: pd.Series) -> np.ndarray:
        words, counts = split_words(texts)
        values = self.table(words)
        total = sums(values[:, :2], counts)
        if len(words) > 1:
            text = np.repeat(np.arange(len(counts)), counts)
            inside = text[:-1] == text[1:]
            pairs = self.push[pair_buckets(np.ascontiguousarray(values[:, 2]).view(np.uint64))]
            total[:, 0] += np.bincount(text[:-1][inside], pairs[inside], len(counts))
            total[:, 1] += np.bincount(text[:-1][inside], minlength=len(counts))
        return 1 / (1 + np.exp(-(total[:, 0] / np.maximum(total[:, 1], 1) + self.bias)))


def train(docs: DataFrame, labels: DataFrame, label_col: str, rows: int = 2_000, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their ids (twice as many rows where ids repeat).

    Null labels and ids are left out, and so is a document with labels that
    contradict each other.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).alias("_low"), F.max(label_col).alias("_high"))
    chosen = known.where("_low = _high").orderBy(F.xxhash64(F.col("_id").cast("string")), "_id").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), F.col("id") == F.col("_id")).select("text", F.col("_low").cast("int").alias("label"))
    sample = sorted(map(tuple, found.limit(2 * rows).collect()))
    return fit([text for text, _ in sample], [label for _, label in sample])


def score(docs: DataFrame, push: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each whole text's probability of class 1, as ``id_col`` and ``score``.

    Empty and null texts get what the model's bias alone gives.  Each row
    gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(push)

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for rows in blocks(frames, "text"):
            yield pd.DataFrame({"id": rows["id"], "score": scorer(rows["text"])})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(judge, T.StructType([rows.schema["id"], T.StructField("score", T.DoubleType())])).withColumnRenamed("id", id_col)


GOOD_FROM = 0.3


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality, learned from four fifths of the labelled documents."""
    docs, labels = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = score(docs, train(docs, labels.where(~held_out), "quality"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))

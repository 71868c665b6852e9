"""Find benchmark passages in a corpus, paraphrases included, by latent semantic retrieval.

Texts are cut into overlapping passages, weighted by TF-IDF over the words of
the benchmark.  A randomised singular value decomposition of all passages,
computed where they lie, gives a latent space in which passages near a
benchmark item are found by their cosine.  What is found is kept only if the
words around it hold most of the item in order, or half of it and its answer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.totals import add_up
from ledgerflow.llm.words import blocks, keep_rows

# Passages are two steps long; those that short items are searched in have shorter steps.
STEP = 32
SHORT_STEPS = (1, 2, 4, 8, 16)
RANK = 96
# Words in more than this share of all passages say little about one.
COMMON = 0.02
NEAR = 0.5
MOST = 0.7
HALF = 0.5
# Fewer words in common say nothing, unless they are the whole item.
LEAST_WORDS = 8
# Items searched for in one pass over the corpus; more take more passes.
ITEMS_PER_PASS = 2_000
SENTENCE = re.compile(r"[.!?]\s+")
# ASCII characters that are neither letters nor digits part words.
PLAIN = bytes(code if code >= 128 or chr(code).isalnum() else 32 for code in range(256))


def words_of(text: str) -> list[bytes]:
    """A text's words in lower case, without marks."""
    return text.lower().encode("utf-8").translate(PLAIN).split()


def common_length(masks: dict[int, int], size: int, words: np.ndarray) -> int:
    """Length of the longest common subsequence; bit i of ``masks[w]`` says that the item's word i is w."""
    open_bits = full = (1 << size) - 1
    for word in words.tolist():
        if hit := masks.get(word):
            met = open_bits & hit
            open_bits = ((open_bits + met) | (open_bits - met)) & full
    return size - open_bits.bit_count()


@dataclass
class Items:
    """A bounded part of a benchmark, its vocabulary, and the latent space it is searched in."""

    ids: list[object]
    texts: list[str]
    answers: list[str | None]
    vocabulary: dict[bytes, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.words = []
        for text in self.texts:
            self.words.append(np.array([self.vocabulary.setdefault(word, len(self.vocabulary)) for word in words_of(text)], np.int64))
        self.masks, self.needed = [], []
        for own, text, answer in zip(self.words, self.texts, self.answers, strict=True):
            masks: dict[int, int] = {}
            for at, word in enumerate(own.tolist()):
                masks[word] = masks.get(word, 0) | 1 << at
            self.masks.append(masks)
            # Without an answer of its own, an item's last full sentence stands for it.
            last = next((part for part in reversed(SENTENCE.split(text)) if len(words_of(part)) > 3), text)
            self.needed.append({self.vocabulary.get(word, -1) for word in words_of(answer or last)})

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Numbers of words in the vocabulary; -1 for others."""
        return np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))

    def weigh(self, frequencies: np.ndarray, passages: float) -> None:
        """Set TF-IDF weights; common words weigh nothing, but for the eight rarest of each item."""
        weights = np.log((passages + 1) / (frequencies + 1)) + 1
        useful = frequencies <= COMMON * passages
        for own in self.words:
            useful[own[np.argsort(frequencies[own], kind="stable")[:8]]] = True
        self.weights = np.where(useful, weights, 0.0).astype(np.float32)

    def project(self, space: np.ndarray) -> None:
        """Set the latent space and place the items in it."""
        self.space = (space * self.weights[:, None]).astype(np.float32)
        self.places = np.stack([_unit(self.space[own].sum(axis=0)) for own in self.words])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def add_runs(table: np.ndarray, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of rows of ``table`` over short runs of ``rows``, which begin at ``first``.

    All runs take their next row at once, so no copy of all rows is made.
    """
    lengths = np.diff(np.append(first, len(rows)))
    order = np.argsort(-lengths, kind="stable")
    begins, total = first[order], table[rows[first[order]]]
    for at in range(1, lengths.max(initial=0)):
        longer = np.count_nonzero(lengths > at)
        total[:longer] += table[rows[begins[:longer] + at]]
    out = np.empty_like(total)
    out[order] = total
    return out


def cut_words(frames: Iterable[pd.DataFrame], items: Items) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of rows with their words' numbers, the text of each word and its place there."""
    for rows in blocks(frames, "_text"):
        own = [words_of(text) for text in rows["_text"]]
        codes = items.numbers(list(chain.from_iterable(own)))
        counts = np.array([len(words) for words in own], np.int64)
        text = np.repeat(np.arange(len(counts)), counts)
        yield rows, codes, text, np.arange(len(codes)) - (np.cumsum(counts) - counts)[text]


def step_starts(inside: np.ndarray, step: int) -> np.ndarray:
    """Whether a step begins at a word, by the words' places in their texts."""
    return inside % step == 0


def count_words(texts: DataFrame, items: Items) -> tuple[np.ndarray, float]:
    """In how many steps of the corpus each word of the vocabulary occurs, and the number of steps."""
    size = len(items.vocabulary)

    def count(frames: Iterator[pd.DataFrame]) -> np.ndarray:
        total = np.zeros(size + 1)
        for _, codes, _, inside in cut_words(frames, items):
            step, known = np.cumsum(step_starts(inside, STEP)) - 1, codes >= 0
            total[:size] += np.bincount(np.unique(step[known] * size + codes[known]) % size, minlength=size)
            total[size] += np.count_nonzero(step_starts(inside, STEP))
        return total

    total = add_up(texts, count, size + 1)
    return total[:size], total[size]


def latent_space(texts: DataFrame, items: Items, rank: int = RANK, seed: int = 7) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix, from one pass over the corpus.

    The corpus adds up its Gram matrix times a random one; the factors follow
    from that product alone.  The benchmark's items are passages too, with as
    much weight as the whole corpus, so that the space tells them apart.
    """
    size, weights = len(items.vocabulary), items.weights
    rank = min(rank, size)
    random = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, rank)))[0].astype(np.float32)
    weighted = random * weights[:, None]

    def multiply(row: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The Gram matrix of rows of words, times ``random``."""
        total = np.zeros((size, rank), np.float32)
        if len(word):
            first = np.flatnonzero(np.diff(row, prepend=-1))
            inner = add_runs(weighted, word, first)
            inner = np.repeat(inner, np.diff(np.append(first, len(row))), axis=0)
            order = np.argsort(word, kind="stable")
            first = np.flatnonzero(np.diff(word[order], prepend=-1))
            total[word[order][first]] = np.add.reduceat(inner[order], first) * weights[word[order][first], None]
        return total

    def sketch(frames: Iterator[pd.DataFrame]) -> np.ndarray:
        total = np.zeros((size, rank))
        for _, codes, _, inside in cut_words(frames, items):
            step, useful = np.cumsum(step_starts(inside, STEP)) - 1, (codes >= 0) & (weights[codes] > 0)
            total += multiply(step[useful], codes[useful])
        return total.ravel()

    product = add_up(texts, sketch, size * rank).reshape(size, rank)
    own = multiply(np.repeat(np.arange(len(items.words)), list(map(len, items.words))), np.concatenate(items.words))
    product += own * (np.linalg.norm(product) / max(np.linalg.norm(own), 1e-9) or 1.0)
    # Nyström's factors of a positive semidefinite matrix from its product with a random one.
    shift = np.linalg.norm(product) * 1e-7 + 1e-12
    product += shift * random
    inner = random.T @ product
    factor = np.linalg.cholesky((inner + inner.T) / 2 + shift * np.eye(rank))
    return np.linalg.svd(np.linalg.solve(factor, product.T).T, full_matrices=False)[0]


MATCH = {"item": T.LongType(), "cosine": T.DoubleType(), "item_share": T.DoubleType(), "answer_found": T.BooleanType()}


class Searcher:
    """Finds the items that blocks of texts hold.

    Every item is searched for in long passages.  A short one would drown in
    the words around it, so it is also compared with shorter passages, down to
    about its own length.
    """

    def __init__(self, items: Items) -> None:
        self.items = items
        sizes = np.array(list(map(len, items.words)))
        self.levels = [(step, np.flatnonzero(sizes <= 2 * step)) for step in SHORT_STEPS if (sizes <= 2 * step).any()]
        self.levels.append((STEP, np.arange(len(sizes))))

    def __call__(self, codes: np.ndarray, text: np.ndarray, inside: np.ndarray) -> list[tuple[int, int, float, float, bool]]:
        """Text, item, cosine, share of the item found in order, and whether its answer is there."""
        items = self.items
        best: dict[tuple[int, int], tuple[float, float, bool]] = {}
        if not len(codes):
            return []
        starts = step_starts(inside, self.levels[0][0])
        begins, number = np.flatnonzero(starts), np.cumsum(starts) - 1
        steps = np.zeros((len(begins), items.space.shape[1]), np.float32)
        useful = np.flatnonzero((codes >= 0) & (items.weights[codes] > 0))
        if len(useful):
            first = np.flatnonzero(np.diff(number[useful], prepend=-1))
            steps[number[useful][first]] = add_runs(items.space, codes[useful], first)
        for step, searched in self.levels:
            # Longer steps are made of whole shorter ones.
            first = np.flatnonzero(step_starts(inside[begins], step))
            if len(first) < len(begins):
                steps, begins = add_runs(steps, np.arange(len(steps)), first), begins[first]
            self._search(codes, text, steps, begins, searched, best)
        return [(own, item, cosine, share, answered) for (own, item), (share, cosine, answered) in best.items()]

    def _search(self, codes: np.ndarray, text: np.ndarray, steps: np.ndarray, begins: np.ndarray, searched: np.ndarray, best: dict[tuple[int, int], tuple[float, float, bool]]) -> None:
        """Compare items with all passages of two steps, and keep the best match of each text and item in ``best``."""
        items, owner, ends = self.items, text[begins], np.append(begins[1:], len(codes))
        places = items.places[searched].T
        joined = np.append(owner[:-1] == owner[1:], False)
        for start in range(0, len(steps), 4096):
            both = steps[start : start + 4096].copy()
            after = steps[start + 1 : start + 4097]
            both[: len(after)] += after * joined[start : start + len(after), None]
            near = _unit(both) @ places
            for at, which in zip(*np.nonzero(near >= NEAR), strict=True):
                passage, item = start + at, searched[which]
                own = owner[passage]
                size = len(items.words[item])
                # Long items reach beyond the passage on either side.
                low, high = begins[passage] - size, ends[min(passage + 1, len(ends) - 1)] + size
                around = codes[max(low, 0) : high][text[max(low, 0) : high] == own]
                common = common_length(items.masks[item], size, around)
                share = common / size
                if share < HALF or common < min(LEAST_WORDS, size):
                    continue
                answered = items.needed[item] <= set(around.tolist())
                if share >= MOST or answered:
                    best[own, item] = max(best.get((own, item), (0.0, 0.0, False)), (share, float(near[at, which]), answered))


def benchmark_parts(benchmark: DataFrame, item_col: str, text_col: str, answer_col: str | None) -> Iterator[Items]:
    """The benchmark in parts of bounded size; items without a word are left out."""
    answer = F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")
    rows = benchmark.select(F.col(item_col).alias("id"), F.col(text_col).alias("text"), answer.alias("answer")).where(F.col("text").isNotNull())
    parts = max(1, -(-rows.count() // ITEMS_PER_PASS))
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toLocalIterator()
        kept = sorted(((r["text"], r["id"], r["answer"]) for r in own if words_of(r["text"])), key=lambda r: r[0])
        if kept:
            texts, ids, answers = zip(*kept, strict=True)
            yield Items(list(ids), list(texts), list(answers))


def prepare(texts: DataFrame, items: Items) -> Items:
    """Weigh and place the items by what all texts hold."""
    items.weigh(*count_words(texts, items))
    items.project(latent_space(texts, items))
    return items


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", benchmark_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """Which texts hold which items: ``id_col``, ``item_col``, ``cosine``, ``item_share`` and ``answer_found``.

    An item is found if 70 % of its words are near each other in the text in
    the item's order, or half of them and all words of its answer, and in
    either case eight words or the whole item.  Clean,
    null and empty texts give no row, nor do null or empty items.  Equal rows
    give equal rows each.
    """
    texts = docs.select(F.col(text_col).alias("_text"))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    kind = benchmark.schema[item_col].dataType
    schema = T.StructType([T.StructField("_id", rows.schema["_id"].dataType), T.StructField("_item", kind), *(T.StructField(name, MATCH[name]) for name in ("cosine", "item_share", "answer_found"))])
    found = docs.sparkSession.createDataFrame([], schema)
    for items in benchmark_parts(benchmark, item_col, benchmark_text_col, answer_col):
        shared = docs.sparkSession.sparkContext.broadcast(prepare(texts, items))

        def search(frames: Iterator[pd.DataFrame], shared: Broadcast = shared) -> Iterator[pd.DataFrame]:
            items, found = shared.value, Searcher(shared.value)
            for block, codes, text, inside in cut_words(frames, items):
                own = block["_id"].to_numpy()
                yield pd.DataFrame([(own[at], items.ids[item], *match) for at, item, *match in found(codes, text, inside)], columns=schema.names)

        found = found.unionByName(rows.mapInPandas(search, schema))
    return found.withColumnsRenamed({"_id": id_col, "_item": item_col})


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", benchmark_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose texts hold no item, with all their columns and without a shuffle."""
    texts = docs.select(F.col(text_col).alias("_text"))
    for items in benchmark_parts(benchmark, item_col, benchmark_text_col, answer_col):
        shared = docs.sparkSession.sparkContext.broadcast(prepare(texts, items))

        def judge(shared: Broadcast = shared) -> Callable[[pd.DataFrame], np.ndarray]:
            found = Searcher(shared.value)

            def clean(rows: pd.DataFrame) -> np.ndarray:
                kept = np.ones(len(rows), bool)
                for _, codes, text, inside in cut_words([rows], shared.value):
                    kept[[match[0] for match in found(codes, text, inside)]] = False
                return kept

            return clean

        docs = keep_rows(docs, text_col, judge)
    return docs


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))

"""Identify the language of texts with a bidirectional gated recurrent network.

The network reads the bytes of a word in both directions, with a space on
either side, and gives every position a probability for each language.  A
document's probabilities pool those of all its positions.  As a word's labels
depend on the word alone, each distinct word runs through the network once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.storage import Scratch
from ledgerflow.llm.words import WordTable, blocks, keep_rows, split_words, sums

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
HIDDEN = 16
# Longer words are read in pieces of this many bytes.
PIECE = 24
# So many pieces run through the network at a time; its states take about 10 KB for each.
AT_ONCE = 1024
EDGE = 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _run(units: dict[str, np.ndarray], side: str, codes: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """States after each byte, read from the left; ``codes`` is (sequences, bytes)."""
    table, inner = units[f"bytes_{side}"], units[f"inner_{side}"]
    width = inner.shape[0]
    state = np.zeros((len(codes), width), np.float32)
    states, steps = [], []
    for at in range(codes.shape[1]):
        given, own = table[codes[:, at]], state @ inner
        gates = _sigmoid(given[:, : 2 * width] + own[:, : 2 * width])
        keep, reset = gates[:, :width], gates[:, width:]
        new = np.tanh(given[:, 2 * width :] + reset * own[:, 2 * width :])
        steps.append((state, keep, reset, new, own[:, 2 * width :]))
        state = new + keep * (state - new)
        states.append(state)
    return np.stack(states, axis=1), steps


def _learn(units: dict[str, np.ndarray], side: str, codes: np.ndarray, steps: list[tuple[np.ndarray, ...]], wanted: np.ndarray, slopes: dict[str, np.ndarray]) -> None:
    """Backpropagation through time; ``wanted`` has the loss slope of each state."""
    inner = units[f"inner_{side}"]
    width = inner.shape[0]
    later = np.zeros_like(wanted[:, 0])
    for at in reversed(range(codes.shape[1])):
        state, keep, reset, new, own = steps[at]
        slope = wanted[:, at] + later
        d_new = slope * (1 - keep) * (1 - new**2)
        d_keep = slope * (state - new) * keep * (1 - keep)
        d_reset = d_new * own * reset * (1 - reset)
        d_own = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
        np.add.at(slopes[f"bytes_{side}"], codes[:, at], np.concatenate([d_keep, d_reset, d_new], axis=1))
        slopes[f"inner_{side}"] += state.T @ d_own
        later = slope * keep + d_own @ inner.T


@dataclass
class LanguageModel:
    """The network's weights and the languages it tells apart."""

    languages: list[str]
    units: dict[str, np.ndarray]

    @classmethod
    def fit(cls, texts: list[str], languages: list[str], steps: int = 300, batch: int = 256, rate: float = 0.01, seed: int = 7) -> LanguageModel:
        """Train on words drawn from labelled texts, every position labelled with the text's language."""
        names = sorted(set(languages))
        draw = np.random.default_rng(seed)
        shapes = {"bytes": (256, 3 * HIDDEN), "inner": (HIDDEN, 3 * HIDDEN)}
        units = {f"{k}_{side}": draw.normal(0, 0.2, shape).astype(np.float32) for k, shape in shapes.items() for side in ("left", "right")}
        units |= {"out": draw.normal(0, 0.2, (2 * HIDDEN, len(names))).astype(np.float32), "bias": np.zeros(len(names), np.float32)}
        model = cls(names, units)
        by_length = defaultdict(lambda: ([], []))
        for text, language in zip(texts, languages, strict=True):
            for piece, _ in _pieces(text.encode("utf-8").split()):
                at = by_length[len(piece)]
                at[0].append(piece)
                at[1].append(names.index(language))
        sets = [(_codes(pieces), np.array(labels)) for _, (pieces, labels) in sorted(by_length.items())]
        if len(names) < 2 or not sets:
            return model
        share = np.array([codes.size for codes, _ in sets], dtype=float)
        mean, square = ({k: np.zeros_like(v) for k, v in units.items()} for _ in range(2))
        for step in range(1, steps + 1):
            codes, labels = sets[draw.choice(len(sets), p=share / share.sum())]
            rows = draw.integers(0, len(codes), batch)
            slopes = model._slopes(codes[rows], labels[rows])
            for k, slope in slopes.items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                units[k] -= rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return model

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        left, left_steps = _run(self.units, "left", codes)
        right, right_steps = _run(self.units, "right", codes[:, ::-1])
        states = np.concatenate([left, right[:, ::-1]], axis=2)
        scores = states @ self.units["out"] + self.units["bias"]
        scores -= scores.max(axis=2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True)), states, left_steps, right_steps

    def _slopes(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean cross-entropy over all positions."""
        logs, states, left_steps, right_steps = self._forward(codes)
        error = np.exp(logs)
        error[np.arange(len(codes)), :, labels] -= 1
        error /= codes.size
        slopes = {k: np.zeros_like(v) for k, v in self.units.items()}
        slopes["out"] = np.einsum("sbh,sbc->hc", states, error)
        slopes["bias"] = error.sum(axis=(0, 1))
        back = error @ self.units["out"].T
        _learn(self.units, "left", codes, left_steps, back[:, :, :HIDDEN], slopes)
        _learn(self.units, "right", codes[:, ::-1], right_steps, back[:, ::-1, HIDDEN:], slopes)
        return slopes

    def label_positions(self, words: list[bytes]) -> np.ndarray:
        """For each word, the sum over its bytes of each language's log-probability; last, the number of bytes."""
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        by_length = defaultdict(lambda: ([], []))
        for piece, word in _pieces(words):
            at = by_length[len(piece)]
            at[0].append(piece)
            at[1].append(word)
        for length, (pieces, owners) in by_length.items():
            for start in range(0, len(pieces), AT_ONCE):
                codes = _codes(pieces[start : start + AT_ONCE])
                logs = self._forward(codes)[0][:, 1:-1].sum(axis=1)
                np.add.at(out, np.array(owners[start : start + AT_ONCE]), np.column_stack([logs, np.full(len(codes), length)]))
        return out


class Reader:
    """Languages and scores of blocks of texts."""

    def __init__(self, model: LanguageModel) -> None:
        self.known = bool(model.languages)
        self.names = np.array([*(model.languages or [UNKNOWN]), UNKNOWN], dtype=object)
        self.table = WordTable(model.label_positions)

    def __call__(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        if not self.known:
            return np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        words, counts = split_words(texts)
        pooled = sums(self.table(words), counts)
        logs = pooled[:, :-1] / np.maximum(pooled[:, -1:], 1)
        odds = np.exp(logs - logs.max(axis=1, keepdims=True))
        read = np.array([bool(LETTER.search(text)) for text in texts])
        return self.names[np.where(read, odds.argmax(axis=1), -1)], np.where(read, odds.max(axis=1) / odds.sum(axis=1), 0.0)


def _pieces(words: list[bytes]) -> Iterator[tuple[bytes, int]]:
    for at, word in enumerate(words):
        for start in range(0, len(word), PIECE):
            yield word[start : start + PIECE], at


def _codes(pieces: list[bytes]) -> np.ndarray:
    """Equally long pieces as rows of bytes, a space on either side."""
    inner = np.frombuffer(b"".join(pieces), np.uint8).reshape(len(pieces), -1)
    return np.pad(inner, ((0, 0), (1, 1)), constant_values=EDGE)


def training_sample(labelled: DataFrame, rows_per_language: int, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """About ``rows_per_language`` labelled texts of each language, chosen by a hash of their ids.

    The share to take of each language is stored first, so that Spark knows
    how small that table is and sends it to the texts instead of shuffling them.
    """
    chance = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1_000_003)) / 1_000_003
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), chance.alias("chance"), F.col(id_col).alias("id")).dropna()
    shares = known.groupBy("lang").agg((F.lit(float(rows_per_language)) / F.count("*")).alias("share"))
    shares = Scratch(labelled.sparkSession, "languages").store(shares, "shares")
    return known.join(shares, "lang").where("chance < share").select("text", "lang")


def train(labelled: DataFrame, rows_per_language: int = 400, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the network on a bounded sample: about ``rows_per_language`` whole texts of each language."""
    sample = sorted(map(tuple, training_sample(labelled, rows_per_language, id_col, text_col, lang_col).collect()))
    return LanguageModel.fit([text for text, _ in sample], [lang for _, lang in sample])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: ``id_col``, ``lang_pred`` and ``score``.

    ``score`` is the pooled probability of the language, from 0 to 1.  A text
    that is null or has no letter is ``und`` with score 0, and so is every
    text if no language was learned.  Equal texts get equal results, and each
    row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = Reader(shared.value)
        for rows in blocks(frames, "_text"):
            names, scores = read(rows["_text"])
            yield pd.DataFrame({"_id": rows["_id"], "lang_pred": names, "score": scores})

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    schema = T.StructType([rows.schema["_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInPandas(label, schema).withColumnRenamed("_id", id_col)


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows whose language is known with a score of ``least_score`` or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge() -> Callable[[pd.DataFrame], np.ndarray]:
        read = Reader(shared.value)

        def known(rows: pd.DataFrame) -> np.ndarray:
            names, scores = read(rows["_text"])
            return (names != UNKNOWN) & (scores >= least_score)

        return known

    return keep_rows(docs, text_col, judge)


def _fold(id_col: str, folds: int) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents that name theirs."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

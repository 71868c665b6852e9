"""Split whole texts into words and look up what belongs to a word, in bounded memory.

A word is a run of characters other than space and the controls 09 to 0D.
Python's ``bytes.split()`` cuts UTF-8 text at exactly these characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_CHARS = 1_000_000


def blocks(frames: Iterable[pd.DataFrame], text_col: str, chars: int = BLOCK_CHARS) -> Iterator[pd.DataFrame]:
    """Cut batches into runs of rows with about ``chars`` characters; a longer text stands alone.

    Null texts become empty ones.
    """
    for frame in frames:
        frame = frame.assign(**{text_col: frame[text_col].fillna("")})
        end = frame[text_col].str.len().cumsum().to_numpy(dtype=np.int64)
        for _, rows in frame.groupby(end // chars, sort=False):
            yield rows


def keep_rows(docs: DataFrame, text_col: str, start: Callable[[], Callable[[pd.DataFrame], np.ndarray]]) -> DataFrame:
    """The rows of ``docs`` whose texts are approved, with all columns as they are and without a shuffle.

    Each task calls ``start`` once; what it returns gets blocks of texts, as
    the column ``_text``, and says which rows stay.
    """
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        approve = start()
        for batch in batches:
            texts = pd.DataFrame({"_text": batch.column(at).to_pandas()})
            if len(texts):
                yield batch.filter(pa.array(np.concatenate([approve(rows) for rows in blocks([texts], "_text")])))

    return docs.mapInArrow(run, docs.schema)


def split_words(texts: Iterable[str]) -> tuple[list[bytes], np.ndarray]:
    """The words of all texts in one list, and how many each text has."""
    words: list[bytes] = []
    counts = []
    for text in texts:
        own = text.encode("utf-8").split()
        counts.append(len(own))
        words += own
    return words, np.array(counts, dtype=np.int64)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of ``values``, each as long as ``counts`` says; an empty run gives 0."""
    out = np.zeros((len(counts), *values.shape[1:]), dtype=np.result_type(values.dtype, np.float64) if values.dtype.kind == "f" else np.int64)
    full = counts > 0
    if full.any():
        starts = np.cumsum(counts) - counts
        out[full] = np.add.reduceat(values, starts[full], axis=0, dtype=out.dtype)
    return out


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


class WordTable:
    """Values of words, computed once for each distinct word.

    ``describe`` gets the new words and returns an array with one row for
    each.  Beyond ``limit`` words the table starts anew, so its memory does
    not grow with the corpus.
    """

    def __init__(self, describe: Callable[[list[bytes]], np.ndarray], limit: int = 300_000) -> None:
        self.describe, self.limit = describe, limit
        self.numbers = _Numbers()
        self.values: np.ndarray | None = None

    def codes(self, words: list[bytes]) -> np.ndarray:
        """A number for each word; ``values`` has the rows of all numbers given out."""
        if len(self.numbers) > self.limit:
            self.numbers, self.values = _Numbers(), None
        known = len(self.numbers)
        codes = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if self.values is None or len(self.numbers) > known:
            fresh = self.describe(list(islice(self.numbers, known, None)))
            self.values = fresh if self.values is None else np.concatenate([self.values, fresh])
        return codes

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """The row of each word."""
        codes = self.codes(words)
        return self.values[codes]

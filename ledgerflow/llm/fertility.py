"""Quality rules: base counts of a text, and how public vocabularies cut it into tokens.

Running text of a language is cut into tokens of a typical length, seldom
falls back to single bytes and spreads over many tokens.  Junk such as runs of
symbols, random letters or one word repeated leaves those bands.  Two
vocabularies measure this: one for many languages gives the length and spread
of tokens, and one with byte fallback shows characters that texts seldom use.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.words import WordTable, blocks, split_words, sums

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
KNOWN_WORDS = 200_000


@dataclass(frozen=True)
class Band:
    """What a clean text of a script may measure."""

    chars_per_token: tuple[float, float]
    most_fallback: float
    least_entropy: float  # share of the most that as many tokens can have


# By the script of most letters.  The limits lie between what clean text and
# random letters of the script measure.  The vocabularies cannot judge texts in
# other scripts, nor Persian, Urdu and others that add letters to the Arabic
# ones: they measure much like random letters, so their band is open.
BANDS = {
    "latin": Band((1.55, 8.0), 0.1, 0.62),
    "cyrillic": Band((1.5, 8.0), 0.1, 0.62),
    "greek": Band((1.3, 8.0), 0.1, 0.62),
    "arabic": Band((1.3, 8.0), 0.1, 0.62),
    "hebrew": Band((1.25, 8.0), 0.1, 0.62),
    "devanagari": Band((0.62, 8.0), 0.3, 0.5),
    "thai": Band((0.9, 8.0), 0.18, 0.5),
    "hangul": Band((0.75, 8.0), 0.55, 0.62),
    "kana": Band((0.9, 8.0), 0.35, 0.62),
    "han": Band((0.6, 8.0), 0.5, 0.62),
    "other": Band((0.2, 8.0), 1.0, 0.3),
}
LATIN = re.compile(r"[A-Za-zªºÀ-ÖØ-öø-ɏḀ-ỿ]+")
LETTERS = re.compile(r"[^\W\d_]+")
SCRIPTS = {
    "cyrillic": re.compile("[\u0400-\u052f]+"),
    "greek": re.compile("[\u0370-\u03ff\u1f00-\u1fff]+"),
    "arabic": re.compile("[\u0620-\u06ff]+"),
    "hebrew": re.compile("[\u05d0-\u05ea]+"),
    "devanagari": re.compile("[\u0900-\u097f]+"),
    "thai": re.compile("[\u0e00-\u0e7f]+"),
    "hangul": re.compile("[\uac00-\ud7a3]+"),
    "kana": re.compile("[\u3041-\u30ff]+"),
    "han": re.compile("[\u3400-\u9fff]+"),
}
ADDED_ARABIC = re.compile("[\u0671-\u06d3]")


def script_of(text: str) -> str:
    """The script of at least half the letters, or of most if several are mixed; ``other`` if it has no band."""
    letters = sum(map(len, LETTERS.findall(text)))
    latin = sum(map(len, LATIN.findall(text)))
    if 2 * latin >= letters:
        return "latin"
    found = {name: sum(map(len, pattern.findall(text))) for name, pattern in SCRIPTS.items()}
    name = max(found, key=found.__getitem__)
    if name == "arabic" and 20 * len(ADDED_ARABIC.findall(text)) >= found[name]:
        return "other"
    return name if found[name] >= max(latin, letters - latin - sum(found.values()), 1) else "other"


def repeated_words(codes: np.ndarray) -> int:
    """Words inside windows of five words that occur more than once in the text."""
    n = len(codes) - WINDOW + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for at in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[at : at + n].astype(np.uint64) + np.uint64(1)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[which] > 1
    if not again.any():
        return 0
    edges = np.zeros(len(codes) + 1, np.int64)
    starts = np.flatnonzero(again)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


# How the vocabulary for many languages splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer runs, as in scripts without spaces, are merged in parts of this many characters.
PART = 200


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from a file of Base64 tokens and numbers."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class Vocabulary:
    """Cuts words into the tokens of both vocabularies, each distinct word once."""

    def __init__(self, ranks: bytes, pieces: bytes) -> None:
        self.merges = tiktoken.Encoding("many languages", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks), special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])
        self.start()

    def start(self) -> None:
        self.tokens = np.zeros(0, np.int32)
        self.table = WordTable(self._cut, limit=2**62)

    def _tokens(self, word: str) -> list[int]:
        """Tokens of a word that follows a space."""
        if len(word) <= PART:
            return self.merges.encode_ordinary(" " + word)
        return [i for at in range(0, len(word), PART) for i in self.merges.encode_ordinary(("" if at else " ") + word[at : at + PART])]

    def _cut(self, words: list[bytes]) -> np.ndarray:
        """For each word: its tokens, where they start in ``tokens``, its pieces and its byte pieces."""
        texts = [word.decode("utf-8") for word in words]
        cut = [self._tokens(text) for text in texts]
        counts = np.array([len(ids) for ids in cut], np.int64)
        fresh = np.fromiter((i for ids in cut for i in ids), np.int32, counts.sum())
        pieces = self.pieces.encode(texts, num_threads=1)
        lengths = np.array([len(ids) for ids in pieces], np.int64)
        fallback = self.is_byte[np.fromiter((i for ids in pieces for i in ids), np.int32, lengths.sum())]
        rows = np.column_stack([counts, len(self.tokens) + np.cumsum(counts) - counts, lengths, sums(fallback.astype(np.int64), lengths)])
        self.tokens = np.concatenate([self.tokens, fresh])
        return rows

    def measure(self, codes: np.ndarray) -> tuple[int, float, float]:
        """Tokens, share of byte pieces and entropy in bits of a text's words."""
        counts, starts, pieces, fallback = self.table.values[codes].T
        total = int(counts.sum())
        if not total:
            return 0, 0.0, 0.0
        ends = np.cumsum(counts)
        ids = self.tokens[np.arange(total) + np.repeat(starts - ends + counts, counts)]
        times = np.bincount(ids)
        share = times[times > 0] / total
        return total, float(fallback.sum() / max(pieces.sum(), 1)), float(-(share * np.log2(share)).sum())


def passes(script: str, word_chars: int, tokens: int, fallback: float, entropy: float, bands: dict[str, Band]) -> bool:
    """Whether a text's figures lie within its script's band."""
    if not tokens:
        return False
    band = bands[script]
    low, high = band.chars_per_token
    most = np.log2(tokens) if tokens > 1 else 1.0
    return low <= word_chars / tokens <= high and fallback <= band.most_fallback and entropy >= band.least_entropy * min(most, 10.0)


COLUMNS = {
    "n_words": T.LongType(), "word_chars": T.LongType(), "n_symbols": T.LongType(), "n_dup_lines": T.LongType(), "n_repeat_words": T.LongType(),
    "base_failed": T.BooleanType(), "kept": T.BooleanType(), "script": T.StringType(), "chars_per_token": T.DoubleType(), "fallback_share": T.DoubleType(), "token_entropy": T.DoubleType(),
}


def apply_quality_rules(docs: DataFrame, ranks_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text", bands: dict[str, Band] | None = None) -> DataFrame:
    """Counts and verdict for every whole text: ``id_col`` and ``COLUMNS``.

    A text fails the base rules with fewer than 10 words, or if more than a
    fifth of its words lie in repeated windows of five words; ``kept`` also
    needs the token figures to lie within the band of its script.  A null
    text has no words and fails.  Each row gives one row.
    """
    with open(ranks_file, "rb") as ranks, open(model_file, "rb") as pieces:
        shared = docs.sparkSession.sparkContext.broadcast((ranks.read(), pieces.read(), bands or BANDS))

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks, pieces, bands = shared.value
        vocabulary = Vocabulary(ranks, pieces)
        for rows in blocks(frames, "text"):
            if len(vocabulary.table.numbers) > KNOWN_WORDS:
                vocabulary.start()
            words, counts = split_words(rows["text"])
            codes = vocabulary.table.codes(words)
            out = []
            for text, own in zip(rows["text"], np.split(codes, np.cumsum(counts)[:-1]), strict=True):
                lines = [line for line in text.split("\n") if line.strip(SPACES)]
                chars = len(text) - sum(map(text.count, SPACES))
                again = repeated_words(own)
                tokens, fallback, entropy = vocabulary.measure(own)
                failed = len(own) < 10 or 100 * again > 20 * len(own)
                script = script_of(text)
                kept = not failed and passes(script, chars, tokens, fallback, entropy, bands)
                out.append((len(own), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), again, failed, kept, script, chars / max(tokens, 1), fallback, entropy))
            yield pd.concat([rows[["id"]].reset_index(drop=True), pd.DataFrame(out, columns=list(COLUMNS))], axis=1)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], *(T.StructField(name, kind) for name, kind in COLUMNS.items())])
    return rows.mapInPandas(judge, schema).withColumnRenamed("id", id_col)


def document_quality_rules(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's counts, and whether it passes the base rules and the token bands."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return apply_quality_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))

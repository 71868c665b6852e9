"""Encode texts as the ids of a SentencePiece BPE vocabulary, and decode them.

Merging pairs by priority gives every prefix of a text exactly one last piece.
An automaton lists the pieces that end at each character; the last piece of the
prefix is the one that can stand behind the last piece of what lies before it.
Two pieces can stand side by side if no merge across their border would have
come before the merges that made them.  With each prefix's last piece in a
table, the ids are read off backwards, in time linear in the text.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from ledgerflow.llm.words import blocks

SPACE = "▁"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
KNOWN_SEGMENTS = 600_000
# Texts decoded at a time.
ROWS = 500
# Longer runs of characters without a space are encoded each time they occur.
KNOWN_LENGTH = 100
# The rank of a merge that does not happen.
NEVER = 1 << 31


def _one_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one_byte_at_a_time", _one_byte)


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Merge neighbours into pieces, the highest score first and the leftmost of equal ones."""
    parts: list[str] = list(text)
    before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
    waiting: list[tuple[float, int, int, str]] = []

    def offer(left: int, right: int) -> None:
        if 0 <= left and right < len(parts) and (both := parts[left] + parts[right]) in scores:
            heapq.heappush(waiting, (-scores[both], left, right, both))

    for at in range(1, len(parts)):
        offer(at - 1, at)
    while waiting:
        _, left, right, both = heapq.heappop(waiting)
        if parts[left] and parts[right] and after[left] == right and parts[left] + parts[right] == both:
            parts[left], parts[right] = both, ""
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
    return [part for part in parts if part]


class Vocabulary:
    """The pieces of a model, by kind, and what stood at their borders while they were merged."""

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
        self.bytes = {i: bytes([int(piece[3:5], 16)]) for i, piece in pieces if model.is_byte(i)}
        self.marks = {i for i, _ in pieces if model.is_control(i)}
        self.end, self.unknown = model.eos_id(), model.unk_id()
        other = {*self.bytes, *self.marks, self.unknown}
        self.ids = {piece: i for i, piece in pieces if i not in other}
        scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        words = [piece for piece in self.ids if piece.strip(SPACE)]
        if len(self.bytes) < 256 or any(SPACE in piece[1:] for piece in words) or model.normalize("Ａ  ") != f"{SPACE}Ａ{2 * SPACE}":
            raise ValueError("a BPE vocabulary with byte fallback, without a normalizer and with at most one space in front of a word is needed")
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: order[score] for piece, score in scores.items()}
        self.spaces = {piece: score for piece, score in scores.items() if not piece.strip(SPACE)}
        self.borders: dict[str, tuple[list, list]] = {}
        for piece in sorted(self.ids.keys() - {piece for piece in self.spaces if len(piece) > 1}, key=len):
            sides: tuple[list, list] = ([], [])
            if len(piece) > 1:
                score = scores.pop(piece)
                halves = merge(piece, scores)
                scores[piece] = score
                if len(halves) != 2 or any(len(half) > 1 and self.ranks[half] >= self.ranks[piece] for half in halves):
                    raise ValueError(f"the vocabulary's merges do not build up {piece!r}")
                # What its halves had at a border, and when this merge took the half itself.
                sides = tuple([*self.borders[half][side][:-1], (half, self.ranks[piece])] for side, half in enumerate(halves))
            self.borders[piece] = tuple([*side, (piece, NEVER)] for side in sides)

    @cached_property
    def encoder(self) -> Encoder:
        """Made once in each process, so that tasks share what they have learnt."""
        return Encoder(self)


def segment_pattern(pieces: Iterable[str]) -> str:
    """A pattern that cuts texts where no piece reaches across: after words, and around line ends if they have no pieces."""
    inside = "\n".join(pieces)
    alone = "\t" if "\t" not in inside else ""
    alone += "\n" if not any("\n" in piece for piece in pieces) else ""
    marks = "".join(mark for mark in ",.;:!?)" if not re.search(f"[{LETTERS}]{re.escape(mark)}", inside))
    parts = [f"{SPACE}*[{LETTERS}]++(?=[{marks}])"] if marks else []
    return "|".join([*parts, f"{SPACE}*[^{SPACE}{alone}]+", f"{SPACE}+", *([f"[{alone}]"] if alone else [])])


class Piece(NamedTuple):
    """A piece as the automaton reports it; ``before`` remembers which pieces can stand behind it."""

    text: str
    length: int
    id: int
    before: dict[str, bool]


class _Known(dict):
    """The ids of segments, as bytes; those of long ones are not kept."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        self.encode = encode

    def __missing__(self, segment: str) -> bytes:
        found = array("i", self.encode(segment)).tobytes()
        if len(segment) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_SEGMENTS:
                self.clear()
            self[segment] = found
        return found


class Encoder:
    """Finds the ids of one text at a time; what words were cut into is remembered."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        self.letters: dict[str, Piece] = {}
        for piece in vocabulary.borders:
            found = Piece(piece, len(piece), vocabulary.ids[piece], {})
            if len(piece) > 1:
                self.automaton.add_word(piece, found)
            else:
                self.letters[piece] = found
        self.automaton.make_automaton()
        self.segments = re.compile(segment_pattern(vocabulary.ids))
        self.known = _Known(self.encode_segment)
        self.fallback = {value: i for i, value in vocabulary.bytes.items()}
        self.end = array("i", [vocabulary.end]).tobytes()

    def can_follow(self, a: str, b: str) -> bool:
        """Whether no merge across the border of ``a`` and ``b`` came before those that made them."""
        ranks = self.vocabulary.ranks
        left, right = iter(self.vocabulary.borders[a][1]), iter(self.vocabulary.borders[b][0])
        (x, x_ends), (y, y_ends) = next(left), next(right)
        while True:
            across = ranks.get(x + y, NEVER)
            if across < x_ends and across <= y_ends:
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                x, x_ends = next(left)
            else:
                y, y_ends = next(right)

    def last_pieces(self, word: str) -> list[Piece | None]:
        """For each prefix of ``word`` the piece it ends with, or None if that is the last character alone."""
        last: list[Piece | None] = [None] * len(word)
        letters = self.letters
        for end, piece in self.automaton.iter(word):
            if last[end] is None:
                start = end - piece[1]
                if start >= 0 and (before := last[start] or letters.get(word[start])) is not None:
                    fits = before[3].get(piece[0])
                    if fits is None:
                        fits = before[3][piece[0]] = self.can_follow(before[0], piece[0])
                    if not fits:
                        continue
                last[end] = piece
        return last

    def encode_segment(self, segment: str) -> list[int]:
        """The ids of spaces and the word behind them."""
        word = segment.lstrip(SPACE)
        spaces = len(segment) - len(word)
        if word and spaces:
            word = SPACE + word
            spaces -= 1
        last, at, found = self.last_pieces(word), len(word) - 1, []
        while at >= 0:
            piece = last[at] or self.letters.get(word[at])
            if piece is None:
                found += [self.fallback[bytes([value])] for value in reversed(word[at].encode("utf-8"))]
                at -= 1
            else:
                found.append(piece[2])
                at -= piece[1]
        found.reverse()
        if spaces:
            # Spaces merge with each other last, so one that found no letter in front of the word is among them.
            ids = self.vocabulary.ids
            if found and found[0] == ids[SPACE]:
                spaces += 1
                del found[0]
            found = [ids[run] for run in merge(SPACE * spaces, self.vocabulary.spaces)] + found
        return found

    def __call__(self, text: str) -> np.ndarray:
        segments = self.segments.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join(map(self.known.__getitem__, segments)) + self.end, np.int32)


class Decoder:
    """Turns ids into text; bytes that are no UTF-8 become replacement characters."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.marks = vocabulary.marks
        self.opens = {i for piece, i in vocabulary.ids.items() if piece.startswith(SPACE)}
        self.texts = {i: piece.replace(SPACE, " ").encode("utf-8") for piece, i in vocabulary.ids.items()}
        self.texts |= vocabulary.bytes | {vocabulary.unknown: " ⁇ ".encode()}

    def __call__(self, ids: list[int]) -> str:
        ids = ids[:-1] if ids and ids[-1] in self.marks else ids
        parts = [ids]
        if not self.marks.isdisjoint(ids):
            # Bytes before and after a mark do not form a character together.
            cuts = [-1, *(at for at, i in enumerate(ids) if i in self.marks), len(ids)]
            parts = [ids[a + 1 : b] for a, b in pairwise(cuts)]
        text = "".join(b"".join(map(self.texts.__getitem__, part)).decode("utf-8", "one_byte_at_a_time") for part in parts)
        first = next((part[0] for part in parts if part), None)
        return text[1:] if first in self.opens else text


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every text, an end id last: ``id_col`` and ``ids``.

    Spaces between words and in front of the text are part of the pieces;
    characters without a piece become their bytes.  Null and empty texts have
    the end id only.  Each row gives one row, repeated ids included, and other
    columns are not read.  The model is read here and sent to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared.value.encoder
        for rows in blocks(frames, "text"):
            yield pd.DataFrame({"id": rows["id"], "ids": [encoder(text) for text in rows["text"]]})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInPandas(run, schema).withColumnRenamed("id", id_col)


def decode(rows: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text of every list of ids: ``id_col``, ``ids`` and ``text``; a null list gives an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(Decoder(Vocabulary(model_file)))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = shared.value
        for frame in frames:
            for at in range(0, len(frame), ROWS):
                given = frame.iloc[at : at + ROWS]
                yield given.assign(text=[decoder(ids.tolist()) if ids is not None else "" for ids in given["ids"]])

    given = rows.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    schema = T.StructType([*given.schema.fields, T.StructField("text", T.StringType())])
    return given.mapInPandas(run, schema).withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of ids, with digests of its ids and of the text they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    done = decode(encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))

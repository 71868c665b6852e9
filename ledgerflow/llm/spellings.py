"""Group the spelling variants of a corpus's words by composing finite-state machines.

The vocabulary is an acceptor, minimised so that equal endings share states.
Composed with a transducer that makes one edit, and with itself again, it
accepts exactly the pairs of words that are one edit apart.

A pair agrees on two of three parts of its words: the first two, the outer
two, or the last two.  So the composition falls apart into partitions, one for
each initial state that two parts lead to, and each partition holds only the
part that may differ.  Every pair is counted in the first partition that has
it; no task ever holds the vocabulary.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import Scratch
from ledgerflow.llm.words import blocks

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_COUNT = 2
# A word is a variant of one that is this many times as frequent.
TIMES = 10
KNOWN_WORDS = 500_000


def count_words(docs: DataFrame, text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """How often each run of ``letters`` occurs, A to Z lower-cased: ``word`` and ``n``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, seen = re.compile(f"[{letters}]+"), Counter()
        for rows in blocks(frames, "text"):
            for text in rows["text"]:
                # Bytes lower-case A to Z only.
                seen.update(runs.findall(text.encode("utf-8").lower().decode("utf-8")))
            if len(seen) > KNOWN_WORDS:
                yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                seen.clear()
        if seen:
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The minimal acyclic acceptor of sorted, distinct strings, composed with one edit and itself.

    A string is known by its place in the order.  ``sizes`` has the number of
    strings each state accepts, so places add up along a path.
    """

    def __init__(self, strings: list[str]) -> None:
        self.arcs: list[list[tuple[str, int, int]]] = []
        self.final: list[bool] = []
        self.sizes: list[int] = []
        self.shared: dict[tuple[int, int], np.ndarray] = {}
        self.states: dict[tuple, int] = {}
        open_arcs: list[list[tuple[str, int]]] = [[]]
        ends = [False]
        last = ""
        for string in [*strings, None]:
            same = 0
            if string is not None:
                while same < len(last) and same < len(string) and last[same] == string[same]:
                    same += 1
            # What the next string does not share is complete, from its end on.
            for at in range(len(last), same, -1):
                state = self._state(ends.pop(), open_arcs.pop())
                open_arcs[-1].append((last[at - 1], state))
            if string is not None:
                open_arcs += [[] for _ in string[same:]]
                ends += [False] * (len(string) - same)
                ends[-1] = True
                last = string
        self.start = self._state(ends[0], open_arcs[0])

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        known = (final, *arcs)
        if known not in self.states:
            self.states[known] = len(self.arcs)
            placed, before = [], int(final)
            for label, state in arcs:
                placed.append((label, state, before))
                before += self.sizes[state]
            self.arcs.append(placed)
            self.final.append(final)
            self.sizes.append(before)
        return self.states[known]

    def both(self, p: int, q: int) -> np.ndarray:
        """Places, from ``p`` and from ``q``, of the strings that both states accept."""
        if p == q:
            return np.repeat(np.arange(self.sizes[p])[:, None], 2, axis=1)
        found = self.shared.get((p, q))
        if found is None:
            found = self.shared[p, q] = self._behind(p, q)
        return found

    def _behind(self, p: int, q: int, without: str = "") -> np.ndarray:
        found = [np.zeros((1, 2), np.int64)] if self.final[p] and self.final[q] else []
        others = {label: (state, before) for label, state, before in self.arcs[q]}
        for label, state, before in self.arcs[p]:
            if label in others and label != without:
                other, there = others[label]
                if len(more := self.both(state, other)):
                    found.append(more + (before, there))
        return np.concatenate(found) if found else NONE

    def one_edit_apart(self) -> np.ndarray:
        """Places of all pairs that differ by one inserted, deleted or replaced character, each pair once."""
        near: list[np.ndarray] = []
        for state, arcs in enumerate(self.arcs):
            found = [near[after] + before for _, after, before in arcs if len(near[after])]
            for at, (label, after, before) in enumerate(arcs):
                found += [more + (before, there) for _, other, there in arcs[at + 1 :] if len(more := self.both(after, other))]
                # The character is inserted in front of a different one, so that a run gives one pair only.
                if len(more := self._behind(after, state, label)):
                    found.append(more + (before, 0))
            near.append(np.concatenate(found) if found else NONE)
        return near[self.start]


NONE = np.zeros((0, 2), np.int64)


def _partitions(word: Column) -> Column:
    """The partitions of a word: ``key``, the part ``own`` that may differ, and how to tell who else has a pair.

    Parts are as long as a third of the shorter word of a pair, so a word at a
    limit visits the partitions of the words that are one character shorter.
    """
    length = F.length(word)

    def parts(third: Column, visits: bool) -> Column:
        def part(kind: int, front: Column, back: Column) -> Column:
            own = F.substring(word, front + 1, length - front - back)
            key = F.concat_ws("|", third.cast("string"), F.lit(str(kind)), F.substring(word, F.lit(1), front), F.substring(word, length - back + 1, back))
            return F.struct(key.alias("key"), own.alias("own"), F.lit(visits).alias("visits"), F.when(F.lit(kind > 0), F.substring(word, F.lit(1), third * (2 if kind == 1 else 1))).alias("claim"))

        return F.array(part(0, third * 2, F.lit(0)), part(1, third, third), part(2, F.lit(0), third * 2))

    own, shorter = F.floor((length - 1) / 3).cast("int"), F.floor((length - 2) / 3).cast("int")
    return F.when(own == shorter, parts(own, False)).otherwise(F.concat(parts(own, False), parts(shorter, True)))


def _near_words(group: pd.DataFrame) -> pd.DataFrame | None:
    """For each word of a partition that has near words: how many, and the most frequent of them."""
    pairs = Acceptor(group["own"].tolist()).one_edit_apart()
    if len(pairs):
        claims, visits = pd.factorize(group["claim"])[0], group["visits"].to_numpy(bool)
        a, b = pairs.T
        pairs = pairs[((claims[a] != claims[b]) | (claims[a] < 0)) & ~(visits[a] & visits[b])]
    if not len(pairs):
        return None
    to, near = np.concatenate([pairs, pairs[:, ::-1]]).T
    words, n = group["word"].to_numpy(), group["n"].to_numpy()
    order = sorted(range(len(words)), key=lambda at: (-n[at], words[at]))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, to, rank[near])
    counts = np.bincount(to, minlength=len(words))
    has = counts > 0
    chosen = np.array(order)[best[has]]
    return pd.DataFrame({"word": words[has], "n": n[has], "n_near": counts[has], "form_n": n[chosen], "form": words[chosen]})


def near_words(words: DataFrame) -> DataFrame:
    """Words one edit apart: ``word``, ``n``, ``n_near``, and the most frequent near word ``form`` with ``form_n``.

    ``words`` has distinct words of three characters or more, and their
    counts ``n``.  Of equally frequent near words the first in code-point
    order counts.  Words without near words have 0 and nulls.
    """

    def compose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: pd.DataFrame | None = None
        for frame in frames:
            rows = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            keys = rows["key"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            yield from _composed(rows, starts, starts[1:])
            # The last partition may go on in the next batch.
            rest = rows.iloc[starts[-1] :]
        if rest is not None:
            yield from _composed(rest, np.array([0]), np.array([len(rest)]))

    placed = words.select("word", "n", F.explode(_partitions(F.col("word"))).alias("_part")).select("word", "n", "_part.*")
    placed = placed.repartition("key").sortWithinPartitions("key", "own")
    found = placed.mapInPandas(compose, "word string, n long, n_near long, form_n long, form string")
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("form_n"), F.lit(None).cast("string").alias("form"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    return found.unionByName(alone).groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("_best")).select("word", "n", "n_near", (-F.col("_best.less")).alias("form_n"), F.col("_best.form").alias("form"))


def _composed(rows: pd.DataFrame, starts: np.ndarray, ends: np.ndarray) -> Iterator[pd.DataFrame]:
    found = []
    for start, end in zip(starts, ends, strict=False):
        if end - start > 1:
            group = rows.iloc[start:end]
            # The composition follows a word to its end, however long it is.
            sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * int(group["own"].str.len().max()) + 1_000))
            if (near := _near_words(group)) is not None:
                found.append(near)
    if found:
        yield pd.concat(found, ignore_index=True)


def follow_forms(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``root``, the word at the end of the chain of forms; a word without a form is its own root.

    Each round doubles the distance that is covered.  Frequencies grow along a
    chain, so it has no circles and few steps.
    """
    ties, turn = scratch.store(words.where("form is not null").select("word", F.col("form").alias("root")), "forms-0"), 0
    while True:
        turn += 1
        next_tie = ties.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        further = ties.join(next_tie, F.col("root") == F.col("_at"), "left")
        ties = scratch.store(further.select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), f"forms-{turn}")
        scratch.drop(f"forms-{turn - 1}")
        if not ties.where("_moved").head(1):
            break
    roots = ties.select(F.col("word").alias("_word"), "root")
    return words.join(roots, F.col("word") == F.col("_word"), "left").withColumn("root", F.coalesce("root", "word")).drop("_word")


def group_spellings(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """The words of all texts with their usual spelling: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words have at least ``least_length`` letters and ``least_count``
    occurrences.  ``form`` is the most frequent word one edit away, if it is
    ``times`` as frequent as the word itself, else null; ``root`` is where the
    forms lead in the end.  Null and empty texts have no words, repeated rows
    count each time, and other columns are not read.
    """
    if least_length < 4 or times < 2:
        raise ValueError("words need four letters at least, and forms must be more frequent than their variants")
    scratch = Scratch(docs.sparkSession, "spellings")
    words = scratch.store(count_words(docs, text_col).where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    usual = F.col("form_n") >= times * F.col("n")
    found = near_words(words).withColumns({"form": F.when(usual, F.col("form")), "form_n": F.when(usual, F.col("form_n"))})
    found = follow_forms(scratch.store(found, "near"), scratch)
    return found.select("word", "form", "root", "n", "n_near", "form_n")

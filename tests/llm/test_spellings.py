"""Spelling groups equal those of a direct comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerflow.llm.spellings import Acceptor, group_spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def directly(texts: list[str | None], least_length: int = 7) -> set[tuple]:
    seen = Counter()
    for text in texts:
        seen.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in seen.items() if len(word) >= least_length and n >= 2}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    form = {word: min(others, key=lambda w: (-words[w], w)) for word, others in near.items() if others}
    form = {word: other for word, other in form.items() if words[other] >= 10 * words[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n, len(near[word]), words.get(form.get(word))) for word, n in words.items()}


def test_acceptor_pairs():
    rng = random.Random(1)
    for _ in range(300):
        strings = sorted({"".join(rng.choices("abc", k=rng.randint(0, 5))) for _ in range(rng.randint(1, 40))})
        pairs = [tuple(sorted(pair)) for pair in Acceptor(strings).one_edit_apart().tolist()]
        assert sorted(pairs) == [(i, j) for i in range(len(strings)) for j in range(i + 1, len(strings)) if one_edit(strings[i], strings[j])]


@pytest.mark.parametrize("least_length", [4, 7])
def test_equals_a_direct_comparison(spark, least_length):
    # Made-up words of few letters, so that many are near each other; some are long runs of one letter.
    rng = random.Random(2)
    words = ["".join(rng.choices("abÉé", k=rng.randint(4, 14))) for _ in range(500)] + ["a" * k for k in range(5, 40)] + ["x" * 20_000, "x" * 20_001]
    texts = [" ".join(rng.choices(words[:40], k=300)) for _ in range(30)] + [", ".join(rng.choices(words, k=300)) for _ in range(30)]
    texts += [None, "", " \n", " ".join(["Example"] * 400 + ["exampel"] * 2 + ["examples"] * 30 + ["exampless"] * 3 + ["x" * 20_000] * 20 + ["x" * 20_001] * 2)] * 2
    docs = spark.createDataFrame([(text, "x", 1, 2) for text in texts], "text string, word string, n int, form int").repartition(7)
    assert {tuple(row) for row in group_spellings(docs, least_length=least_length).collect()} == directly(texts, least_length)


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([(None,), ("short 1234567890",)], "text string")).count() == 0
    assert group_spellings(spark.createDataFrame([], "text string")).count() == 0

"""Operators agree with direct computations, or reach a held-out accuracy, on the test tables."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import fertility, language_id, latent_leaks, mixing, ngram_join, substrings, subword_quality, token_counts
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def docs():
    return pd.read_parquet(f"{data_dir('sf0.01')}/documents.parquet").fillna({"text": ""}).set_index("doc_id")


def test_repeated_passages(spark, docs):
    words = {k: text.encode().split() for k, text in docs.text.items()}
    seen = Counter(tuple(own[i : i + 35]) for own in words.values() for i in range(len(own) - 34))
    for row in substrings.remove_repeats(spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")).collect():
        own = words[row.doc_id]
        gone = {i + j for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1 for j in range(35)}
        assert row.n_removed == len(gone)
        assert row.kept.encode() == b" ".join(word for i, word in enumerate(own) if i not in gone)


def test_components(spark, docs):
    grams = {}
    for k, text in docs.text.items():
        own = text.encode().lower().split()
        grams[k] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    root = {k: k for k in grams}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    by_size = sorted((k for k in grams if grams[k]), key=lambda k: len(grams[k]))
    for at, a in enumerate(by_size):
        for b in by_size[at + 1 :]:
            if 100 * len(grams[a]) < 80 * len(grams[b]):
                break
            both = len(grams[a] & grams[b])
            if 100 * both >= 80 * (len(grams[a]) + len(grams[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = ngram_join.similar_documents(spark, data_dir("sf0.01")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(own), find(k)) for k, own in grams.items()}


def test_tokens(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = {k: len(code.ids) for k, code in zip(docs.index, tokenizer.encode_batch(list(docs.text), add_special_tokens=False), strict=True)}
    assert {r.doc_id: r.n_tokens for r in token_counts.document_token_counts(spark, data_dir("sf0.01")).collect()} == wanted
    counter = token_counts.TokenCounter(tokenizer.to_str(), token_counts.whole_tokens(tokenizer))
    for text in ["<|endoftext|>a<|endoftext|>", "  x\n\n y\t", "漢字 \x1c ﬁ é", "it's 12² ª", ""]:
        assert counter(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_leaks(spark, docs):
    plain = {k: b" %b " % b" ".join(latent_leaks.words_of(text)) for k, text in docs.text.items()}
    items = pd.read_parquet(f"{data_dir('sf0.01')}/benchmark.parquet")
    wanted = {(k, item) for item, text in zip(items.item_id, items.text, strict=True) for k, own in plain.items() if b" %b " % b" ".join(latent_leaks.words_of(text)) in own}
    assert {(r.doc_id, r.item_id) for r in latent_leaks.leaked_benchmark_items(spark, data_dir("sf0.01")).collect()} == wanted


def test_short_leaks_among_common_words(spark):
    # Made-up words, a few of them very common; a quarter of each longer item is replaced.
    random = np.random.default_rng(1)
    chances = 1 / np.arange(1, 30_001)

    def draw(size):
        return [f"w{k}" for k in random.choice(30_000, size, p=chances / chances.sum())]

    items = [draw(8 + k % 9) for k in range(400)]
    texts = []
    for item in items:
        own = list(item)
        for at in random.choice(len(own), min(len(own) // 4, len(own) - 8), replace=False):
            own[at] = "other"
        texts.append(" ".join(draw(random.integers(200)) + own + draw(150)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in latent_leaks.find_leaks(docs, benchmark).collect()}
    assert {(k, k) for k in range(len(items))} - found == set()


def test_mix_meets_its_targets(spark):
    rows = mixing.document_mix(spark, data_dir("sf0.01")).toPandas()
    assert (rows.taken <= 3 * rows["size"]).all()
    sources = rows.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert sources.target.sum() == pytest.approx(rows["size"].sum())
    assert (sources.target <= 3 * sources["size"] + 1e-6).all()
    assert ((sources.taken - sources.target).abs() <= 0.03 * sources.target).all()
    again = mixing.document_mix(spark, data_dir("sf0.01")).toPandas()
    assert rows.set_index("doc_id").taken.sort_index().equals(again.set_index("doc_id").taken.sort_index())


def test_small_sources_are_filled_with_documents_that_fit(spark):
    # Made-up sizes: after the first document that is too long, shorter ones still fit.
    sizes = [("a", n) for n in (1_100, 700, 450, 320, 240, 130, 90, 60, 45, 30, 20, 10)] + [("b", 900)] * 20
    rows = spark.createDataFrame([(k, *row) for k, row in enumerate(sizes)], "doc_id long, source string, size int")
    docs = rows.select("doc_id", "source", F.expr("repeat('w ', size)").alias("text"), "size")
    taken = {r.doc_id: r["size"] for r in mixing.mix(docs, weights=(1.0, 9.0)).where("source = 'a'").collect()}
    missing = sum(size for _, size in sizes) / 10 - sum(taken.values())
    assert all(size > missing for at, (source, size) in enumerate(sizes) if source == "a" and at not in taken)


@pytest.mark.parametrize("others", [1_000, 2_000])
def test_mix_meets_its_targets_with_long_documents(spark, others):
    sizes = [("a", 400)] * 500 + [("a", 100_000)] * 5 + [("b", 2_000)] * others
    rows = spark.createDataFrame([(k, *row) for k, row in enumerate(sizes)], "doc_id long, source string, size int")
    docs = rows.select("doc_id", "source", F.expr("repeat('w ', size)").alias("text"), "size")
    taken = {r.source: r.words for r in mixing.mix(docs).groupBy("source").agg(F.sum("size").alias("words")).collect()}
    target = min(3 * 700_000, (700_000 + 2_000 * others) * 5 / 7)
    # Nothing is nearer than half of a long document.
    assert abs(taken["a"] - target) <= (50_000 if target < 3 * 700_000 else 0)


def test_held_out_accuracy(spark, docs):
    languages = language_id.document_languages(spark, data_dir("sf0.01")).where("held_out").toPandas().set_index("doc_id")
    assert (languages.lang_pred == docs.lang.reindex(languages.index)).mean() > 0.97
    labels = pd.read_parquet(f"{data_dir('sf0.01')}/labels.parquet").set_index("doc_id").quality
    scores = subword_quality.document_quality_scores(spark, data_dir("sf0.01")).where("held_out").toPandas().set_index("doc_id").score
    both = pd.concat([scores, labels], axis=1, join="inner")
    good, bad = both.score[both.quality == 1], both.score[both.quality == 0]
    assert sum((good > score).mean() for score in bad) / len(bad) > 0.97


def test_quality_counts(spark, docs):
    for row in fertility.document_quality_rules(spark, data_dir("sf0.01")).limit(200).collect():
        text = docs.text[row.doc_id]
        own = text.encode().split()
        windows = [tuple(own[i : i + 5]) for i in range(len(own) - 4)]
        times = Counter(windows)
        again = {i + j for i, window in enumerate(windows) if times[window] > 1 for j in range(5)}
        assert (row.n_words, row.n_repeat_words, row.word_chars) == (len(own), len(again), sum(len(word.decode()) for word in own))
        assert row.base_failed == (len(own) < 10 or 100 * len(again) > 20 * len(own))


def test_short_runs_are_added_up_like_one_by_one():
    table = np.random.default_rng(1).normal(size=(50, 4)).astype(np.float32)
    rows = np.random.default_rng(2).integers(0, 50, 40)
    first = np.array([0, 1, 9, 12, 39])
    np.testing.assert_allclose(latent_leaks.add_runs(table, rows, first), np.add.reduceat(table[rows], first), atol=1e-5)
    assert latent_leaks.add_runs(table, rows[:0], first[:0]).shape == (0, 4)

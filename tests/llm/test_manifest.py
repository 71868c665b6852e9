"""Manifests agree with a tree hashed directly, and proofs reveal changed rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.manifest import folded, manifest, proof, row_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, at int, tree int, _group string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """The digest that is left, and for each node its siblings' digests on the way."""
    places, found = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = at // fanout * fanout
            found[i] += "".join(node for k, node in enumerate(nodes[run : run + fanout], run) if k != at)
        nodes = [sha("".join(nodes[at : at + fanout])) for at in range(0, len(nodes), fanout)]
        places = [at // fanout for at in places]
    return nodes[0], found


def directly(rows: list[tuple], fanout: int) -> dict:
    groups = sorted({row[2] for row in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for group in groups:
        own = sorted((row for row in rows if row[2] == group), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[group] = (own, *climb([leaf(row) for row in own], fanout))
    root, above = climb([trees[group][1] for group in groups], fanout)
    return {(row[0], group, leaf(row), top, root, own + upper) for (group, (members, top, proofs)), upper in zip(trees.items(), above, strict=True) for row, own in zip(members, proofs, strict=True)}


@pytest.mark.parametrize("fanout", [2, 3])
def test_equals_a_tree_hashed_directly(spark, fanout):
    # Made-up rows: one group of several blocks, groups of one and two rows, nulls, repeated ids.
    rows = [(k, "s", "en", k % 5, f"text {k}") for k in range(-700, 700)]
    rows += [(1, None, None, None, None), (2, "", "de", 0, ""), (None, "ä", "de", 1, "é"), (5, "s", "fr", 1, "x"), (5, "s", "fr", 2, "x"), (5, "s", "", 2, "long " * 20_000)]
    docs = spark.createDataFrame([(*row, "own", 1, 2, "x") for row in rows], SCHEMA).repartition(5)
    found = manifest(docs, fanout=fanout)
    keyed = found.join(docs.select(row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text"))).alias("leaf"), "lang"), "leaf")
    got = {(r.doc_id, r.lang, r.leaf, r.subroot, r.root, r.proof) for r in keyed.withColumn("proof", proof(F.col("siblings"))).collect()}
    assert got == directly(rows, fanout)
    checks = found.select(folded(F.col("leaf"), F.col("siblings")).alias("same"), folded(F.sha2("leaf", 256), F.col("siblings")).alias("other"), "root")
    assert checks.where("same = root and other <> root").count() == len(rows)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, None, None, None, None)] * 3, SCHEMA)
    assert manifest(docs).count() == 3
    assert manifest(docs).select("root").distinct().count() == 1
    assert manifest(docs.limit(0)).count() == 0

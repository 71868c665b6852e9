"""Ids and decoded texts equal those of the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from ledgerflow.llm import pieces
from tests.conftest import data_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_every_document(spark, library):
    docs = pd.read_parquet(f"{data_dir('sf0.01')}/documents.parquet").fillna({"text": ""}).set_index("doc_id").text
    read = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    for row in pieces.decode(pieces.encode(read, MODEL), MODEL).collect():
        wanted = library.encode(docs[row.doc_id], add_eos=True)
        assert (row.ids, row.text) == (wanted, library.decode(wanted))


def test_texts_of_all_kinds(library):
    # Made-up strings: runs of one letter and of spaces, rare scripts, control strings, joined pieces.
    rng = random.Random(3)
    own = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32_000)]
    texts = ["", " ", "\x00a", "a▁b", "<s>x</s>", "<0x0A>\n\t", "漢字𝄞", "  \n  x  ", "a" * 5_000, " " * 3_000, "ab" * 700 + " " * 99 + "."]
    texts += ["".join(rng.choices(own, k=rng.randint(1, 12))) for _ in range(20_000)]
    texts += ["".join(rng.choices("aeiotns é\n=-▁字", k=rng.randint(1, 60))) for _ in range(20_000)]
    encoder, decoder = pieces.Encoder(vocabulary := pieces.Vocabulary(MODEL)), pieces.Decoder(vocabulary)
    for text in texts:
        wanted = library.encode(text, add_eos=True)
        assert encoder(text).tolist() == wanted, text
        assert decoder(wanted) == library.decode(wanted)
    for _ in range(20_000):
        ids = rng.choices([*range(1, 300), 28_705, 28_708, 29_871], k=rng.randint(0, 9))
        assert decoder(ids) == library.decode(ids), ids


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, "", 1), (None, "x", 1)], "doc_id long, text string, ids int")
    found = pieces.decode(pieces.encode(docs, MODEL), MODEL)
    assert sorted((r.doc_id or 0, len(r.ids), r.text) for r in found.collect()) == [(0, 2, "x"), (1, 1, ""), (1, 1, "")]
    assert pieces.encode(docs.limit(0), MODEL).count() == 0

"""Count the tokens of texts under a byte-level BPE vocabulary.

The vocabulary is tested once, before any text is read: every entry that the
tokenizer encodes, alone, as one token goes into a table.  Texts are cut into
the tokenizer's pre-tokens; those in the table count as one, and only the
others are merged, each distinct one once while it stays in a worker's table.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ledgerflow.llm.words import blocks

# Texts of these characters only are cut here, others by the tokenizer's own
# code: engines and Unicode versions differ on rarer letters and spaces.
SETTLED = re.compile(r"[\t\n\r\x20-\x7E¡-Ƞ‐-‧]*")
# All letters and numbers among them.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-Ƞ"
NUMBERS = "0-9²³¹¼-¾"
# The pre-token pattern of byte-level BPE vocabularies.
PRE_TOKEN = rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^\s{LETTERS}{NUMBERS}]+|\s+(?!\S)|\s+"
KNOWN_PIECES = 500_000


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's strings that are one token when they are encoded alone."""
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size(with_added_tokens=False))]
    codes = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [text for text, code in zip(texts, codes, strict=True) if len(code.ids) == 1 and "�" not in text]


class _Costs(dict):
    """Tokens of a pre-token; merges those it does not know yet."""

    def __init__(self, tokenizer: Tokenizer, whole: Iterable[str]) -> None:
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer = tokenizer
        self.limit = len(self) + KNOWN_PIECES

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(self) < self.limit:
            self[piece] = n
        return n


class TokenCounter:
    """Counts the tokens of one text as the tokenizer would."""

    def __init__(self, definition: str, whole: Iterable[str]) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.costs = _Costs(self.tokenizer, whole)
        self.pieces = re.compile(PRE_TOKEN)
        special = sorted((t["content"] for t in json.loads(definition)["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

    def __call__(self, text: str) -> int:
        if not SETTLED.fullmatch(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.costs.__getitem__, self.pieces.findall(part))) for part in parts)


def check_definition(definition: str) -> None:
    """Refuse tokenizers whose pre-tokens this module does not cut."""
    given = json.loads(definition)
    cut = given["pre_tokenizer"] or {}
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in given["added_tokens"])
    if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or given["normalizer"] or not plain:
        raise ValueError("a byte-level BPE vocabulary without a normalizer or prefix space is needed")


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text: ``id_col``, ``n_bytes``, ``n_tokens``.

    No begin or end token is added, and a special token's string inside a
    text counts as that token, as is the tokenizer's default.  Each input row
    gives one row, repeated ids included; a null text counts as empty, with 0
    bytes and 0 tokens.  Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    check_definition(definition)
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(*shared.value)
        for rows in blocks(frames, "text"):
            yield pd.DataFrame({
                "id": rows["id"],
                "n_bytes": [len(text.encode("utf-8")) for text in rows["text"]],
                "n_tokens": [counter(text) for text in rows["text"]],
            })

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.mapInPandas(count, schema).withColumnRenamed("id", id_col)


CONTEXT_TOKENS = 1024


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counted = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)

"""Landing: JSONL round trip with declared schema, and each file landed once."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.feeds import TRANSACTIONS
from ledgerflow.sources.bronze import to_bronze
from ledgerflow.sources.landed import read_feed_json

# Feed lines made up for the tests, with an extra field, a missing field,
# non-ASCII text, a quote and a repeated line.
LINES = [
    {"transaction_id": "T1", "account_id": "A1", "transaction_timestamp": "2026-02-01T10:00:00Z", "updated_at": "2026-02-01T10:05:00Z",
     "transaction_type": "purchase", "channel": "card", "amount": "10.50", "currency": " usd ", "status": "SETTLED", "extra": "dropped"},
    {"transaction_id": "T2", "account_id": "Á\"2", "transaction_timestamp": "2026-02-01T11:00:00Z", "amount": "1234567890123456.78"},
    {"transaction_id": "T2", "account_id": "Á\"2", "transaction_timestamp": "2026-02-01T11:00:00Z", "amount": "1234567890123456.78"},
]


def test_jsonl_round_trip_keeps_text_and_builds_payload(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    folder = os.path.join(root, "transactions", "dt=2026-02-01")
    os.makedirs(folder)
    with open(os.path.join(folder, "part_000.jsonl"), "w", encoding="utf-8") as out:
        for line in LINES:
            out.write(json.dumps(line, ensure_ascii=False) + "\n")
    df = read_feed_json(spark, f"{root}/transactions/*/*.jsonl", TRANSACTIONS, landing_root=root)
    stamped = df.withColumn("batch_id", F.lit("b1")).withColumn("ingested_at", F.lit(dt.datetime(2026, 2, 2)))
    rows = to_bronze(stamped, TRANSACTIONS).orderBy("transaction_id").collect()
    assert len(rows) == 3
    assert rows[0].source_file == "transactions/dt=2026-02-01/part_000.jsonl"
    assert rows[0].currency == " usd " and rows[1].updated_at is None
    assert rows[1].amount == "1234567890123456.78"
    assert json.loads(rows[0].raw_payload) == {k: v for k, v in LINES[0].items() if k != "extra"}
    assert rows[1].raw_payload == '{"transaction_id":"T2","account_id":"Á\\"2","transaction_timestamp":"2026-02-01T11:00:00Z","amount":"1234567890123456.78"}'
    assert str(rows[1].record_loaded_date) == "2026-02-02"


def _landed(spark, loads):
    rows = []
    for batch, files in loads:
        at = dt.datetime.strptime(batch[-8:], "%Y%m%d")
        for name, ids in files:
            rows += [(i, "A1", None, None, None, None, "1.00", "USD", "SETTLED", batch, name, at) for i in ids]
    return spark.createDataFrame(rows, TRANSACTIONS.landed_schema)

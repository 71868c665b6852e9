"""The corpus pipeline keeps clean documents once and spreads their bytes over the shards."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from ledgerflow.llm import slots
from tests.conftest import data_dir


def test_stages_in_turn(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
    placed = corpus_pipeline.run(spark, folder)
    assert placed.columns == [*docs.columns, "virtual_slot", "shard"]
    assert placed.groupBy("doc_id").agg(F.countDistinct("shard").alias("shards")).where("shards > 1").count() == 0


def test_long_documents_leave_shards_even(spark, tmp_path):
    # Made-up lengths: one text in a hundred is a thousand times longer than the others.
    size = F.when(F.col("id") % 100 == 0, 50_000).otherwise(50)
    docs = spark.range(8_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), size).alias("text"))
    path = str(tmp_path / "map")
    placed = slots.place(docs, slots.map_by_bytes(docs, 8, path))

    def spread(rows):
        held = [r[1] for r in rows.groupBy("shard").agg(F.sum(F.length("text"))).collect()]
        return max(held) - min(held)

    # Slots move whole, so a shard ends within about one long text of the mean on either side.
    assert spread(placed) <= 2 * 50_000 < spread(slots.place(docs, slots.load_map(spark, path, 1)))

"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import Scratch


def connect(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The least member of each linked node's component: ``node`` and ``root``, roots left out.

    ``links`` has the columns ``a`` and ``b``.  Each round ties a node's larger
    neighbours, then its smaller ones, to the least node it knows, until every
    node is tied to its root.  Rounds are stored, so a lost executor costs one
    round at most.
    """
    edges = scratch.store(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), f"{name}-0")
    seen, turn = None, 0
    while True:
        turn += 1
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("_least"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.least("node", "_least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("_least"))
        smaller = larger.join(least, "node")
        tied = smaller.select("node", F.col("_least").alias("root")).unionByName(smaller.where("root <> _least").select(F.col("root").alias("node"), F.col("_least").alias("root")))
        edges = scratch.store(tied.distinct(), f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges
        seen = state

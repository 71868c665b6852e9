"""Mix the sources of a corpus to target weights by Pareto order sampling.

Each source gets a target of words.  A document first gets the whole copies
that are certain; the rest of the target is filled with one more copy of
documents ranked by random odds divided by inclusion odds, until the words are
used up.  Everything is decided by a hash of the ids and a few figures for each
source, so reruns agree and the texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import Scratch
from ledgerflow.llm.words import WORD_PATTERN

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
# A document of this many words is half as likely to be drawn as a short one,
# as it fills the place of many others.
LONG_WORDS = 10_000
BINS = 4096
LEAST_ODDS = 1e-6


def word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Words that the mix takes of each source: ``source``, ``source_size`` and ``target``.

    Sources in code point order, null last, have the given weights in turn and
    share the size of the whole corpus.  No target exceeds three times its
    source's size; what is above is shared among the others by weight.  All
    windows here run over one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    most = (MOST_COPIES * F.col("source_size")).cast("double")
    everything, order = Window.partitionBy(), Window.orderBy("_reach", F.col("source").asc_nulls_last())
    ranked = weighted.withColumns({"_most": most, "_reach": most / F.col("_weight")})
    # If the sources before this one take all they may, the others get this much for each unit of weight.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("_weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ranked = ranked.withColumns({"_level": level, "_rank": F.row_number().over(order)})
    fair = F.min(F.when(F.col("_level") <= F.col("_reach") * (1 + 1e-12), F.struct("_rank", "_level"))).over(everything)["_level"]
    return ranked.select("source", "source_size", F.least("_most", fair * F.col("_weight")).alias("target"))


def with_scale(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``scale``: a document's preference times it, but at most three, is the number of copies to expect.

    What the most preferred documents cannot take is passed on to the others,
    so that the expected words of a source add up to its target.  The windows
    run over one row for each distinct preference, of which a source has few.
    """
    levels = _same_source(sizes.where("size > 0").groupBy("source", "preference").agg(F.sum("size").alias("_size")), targets)
    order = Window.partitionBy("source").orderBy(F.col("preference").desc())
    # If all that are preferred to these are taken three times, the others share the rest by preference.
    rest = F.col("target") - MOST_COPIES * F.coalesce(F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    scale = rest / F.sum(F.col("_size") * F.col("preference")).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    fits = levels.withColumn("_scale", scale).where(F.col("_scale") * F.col("preference") <= MOST_COPIES * (1 + 1e-12))
    return _same_source(targets, fits.groupBy("source").agg(F.max_by("_scale", "preference").alias("scale")), "left")


def _ranked(rows: DataFrame) -> DataFrame:
    """Add certain copies and the Pareto rank; needs ``size``, ``draw``, ``preference`` and the source's figures."""
    expected = F.least(F.lit(float(MOST_COPIES)), F.col("scale") * F.col("preference"))
    expected = F.when(F.col("size") > 0, expected).otherwise(F.least(F.lit(1.0), F.col("target")))
    rows = rows.withColumn("_copies", F.floor(expected + 1e-9)).withColumn("_odds", F.greatest(F.lit(LEAST_ODDS), F.least(F.lit(1 - LEAST_ODDS), expected - F.col("_copies"))))
    chance = (F.shiftrightunsigned("draw", 11) + 0.5) / float(2**53)
    rank = chance / (1 - chance) / (F.col("_odds") / (1 - F.col("_odds")))
    rows = rows.withColumn("_rank", rank / (1 + rank))
    return rows.withColumn("_bin", F.floor(F.col("_rank") * BINS)).withColumn("_open", (F.col("_copies") < MOST_COPIES) & (F.col("size") > 0))


def _same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, where null equals null."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def decide(sizes: DataFrame, targets: DataFrame, scratch: Scratch) -> DataFrame:
    """Up to which rank each source's documents get one more copy: the figures of ``targets`` and ``last``, ``extra``.

    ``extra`` holds the draws of documents beyond that rank which fill the
    words still missing.  Ranks are summed in bins, and only the bin in which
    a source's words run out is put in order.
    """
    rows = _ranked(_same_source(sizes, targets))
    bins = rows.groupBy("source", "_bin").agg(F.sum(F.when(F.col("_open"), F.col("size")).otherwise(0)).alias("_size"), F.sum(F.col("_copies") * F.col("size")).alias("_certain"))
    so_far = Window.partitionBy("source").orderBy("_bin")
    bins = bins.withColumns({"_sum": F.sum("_size").over(so_far), "_sure": F.sum("_certain").over(Window.partitionBy("source"))})
    full = F.col("_sum") <= F.col("target") - F.col("_sure")
    cut = _same_source(bins, targets).groupBy("source").agg(
        F.min(F.when(~full, F.col("_bin"))).alias("_cut"), F.coalesce(F.max(F.when(full, F.col("_sum"))), F.lit(0)).alias("_before"), (F.first("target") - F.first("_sure")).alias("_need")
    )
    inside = _same_source(rows.where("_open").select("source", "_bin", "_rank", "draw", "size"), cut).where("_bin = _cut")
    running = F.col("_before") + F.sum("size").over(Window.partitionBy("source").orderBy("_rank", "draw"))
    taken = inside.withColumn("_sum", running).where("_sum <= _need").groupBy("source").agg(F.max(F.struct("_rank", "draw")).alias("_last"), F.max("_sum").alias("_taken"))
    start = F.struct((F.coalesce("_cut", F.lit(BINS + 1)) / F.lit(float(BINS))).alias("_rank"), F.lit(-(2**63)).alias("draw"))
    cut = _same_source(cut, taken, "left").select("source", F.coalesce("_last", start).alias("last"), (F.col("_need") - F.coalesce("_taken", "_before")).alias("_gap"))
    cut = scratch.store(cut, "cuts")
    rest = rows.where("_open").select("source", "_rank", "draw", "size")
    filled = scratch.store(_same_source(cut, _fill(_same_source(rest, cut).where(F.struct("_rank", "draw") > F.col("last"))), "left"), "fills")
    filled = filled.select("source", "last", F.coalesce("_fill.gap", "_gap").alias("_gap"), F.coalesce("_fill.draws", F.array().cast("array<bigint>")).alias("_draws"))
    # One more document may overshoot the target if that comes nearer to it.
    rest = _same_source(rest, filled).where((F.struct("_rank", "draw") > F.col("last")) & ~F.array_contains("_draws", F.col("draw")))
    error = F.abs(F.col("_gap") - F.col("size"))
    best = rest.where(error < F.col("_gap")).groupBy("source").agg(F.min(F.struct(error.alias("_error"), "draw"))["draw"].alias("_best"))
    extra = F.array_compact(F.concat("_draws", F.array("_best"))).alias("extra")
    return _same_source(targets, _same_source(filled, best, "left").select("source", "last", extra))


def _fill(rest: DataFrame) -> DataFrame:
    """For each source, documents that fit into its missing words one after the other: ``_fill`` with ``gap`` and ``draws``.

    Of all documents of about the same size (four classes for each doubling)
    the first in rank is considered, from the longest class down, so a source
    has at most a few hundred candidates.
    """
    doc = F.struct("_rank", "draw", "size")
    firsts = rest.where("size <= _gap").groupBy("source", F.floor(4 * F.log2("size")).alias("_class")).agg(F.min(doc).alias("_doc"), F.first("_gap").alias("_gap"))
    lists = firsts.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("_doc.size", "_doc.draw")), asc=False).alias("_docs"), F.first("_gap").alias("_gap"))
    start = F.struct(F.col("_gap").cast("double").alias("gap"), F.array().cast("array<bigint>").alias("draws"))
    taking = lambda left, doc: F.struct((left["gap"] - doc["size"]).alias("gap"), F.concat(left["draws"], F.array(doc["draw"])).alias("draws"))
    return lists.select("source", F.aggregate("_docs", start, lambda left, doc: F.when(doc["size"] <= left["gap"], taking(left, doc)).otherwise(left)).alias("_fill"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents and the decision for each source, both stored."""
    scratch = Scratch(docs.sparkSession, "mix")
    size = word_count(text_col)
    sizes = scratch.store(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size"), _draw(id_col).alias("draw")).withColumn("preference", _preference("size")), "sizes")
    # Stored figures of the sources are small, which Spark then knows: it sends them to the documents of a large source.
    targets = scratch.store(with_scale(scratch.store(source_targets(sizes, weights), "shares"), sizes), "targets")
    return sizes, scratch.store(decide(sizes, targets, scratch), "decisions")


def _draw(id_col: str) -> Column:
    return F.xxhash64(F.lit("mix"), F.col(id_col).cast("string"))


def _preference(size: str) -> Column:
    return 1 / (1 + F.col(size) / float(LONG_WORDS))


def copies_taken(sizes: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add ``copies``, from 0 to 3, to rows with a size, source and draw."""
    rows = _ranked(_same_source(sizes, decisions))
    more = F.col("_open") & ((F.struct("_rank", "draw") <= F.col("last")) | F.array_contains("extra", F.col("draw")))
    return rows.withColumn("copies", (F.col("_copies") + more.cast("int")).cast("int"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, with the columns of ``docs``.

    Null texts have no words, and null ids share one draw.  Documents without
    words are kept once if their source is taken at all.  Rows with equal ids
    share a decision.  An empty table stays empty.
    """
    _, decisions = plan_mix(docs, id_col, text_col, source_col, weights)
    own = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("_row")
    rows = docs.select(own, F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size"), _draw(id_col).alias("draw")).withColumn("preference", _preference("size"))
    taken = copies_taken(rows, decisions).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document, and its source's size and target."""
    sizes, decisions = plan_mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    taken = copies_taken(sizes, decisions)
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")

"""Rebuild conversations from event logs and render them for training.

A log holds events of messages: ``message`` opens one with a role and text,
``delta`` adds streamed text to it, ``edit`` replaces its text, and
``regenerate`` empties it and drops the messages opened since, so that later
events fill it anew.  Spark partitions the log by conversation, orders it by
sequence number and folds it into final messages, which are then rendered with
turn marks and a mask of the assistant's texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
EVENT_KINDS = ("message", "delta", "edit", "regenerate")
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash between ``<`` and ``|``, one more than there were, so that no mark can appear."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log: ``conv_id``, ``opened`` (their place), ``role`` and ``text``.

    ``events`` has the columns ``conv_id``, ``seq``, ``message_id``, ``kind``,
    ``role`` and ``text``; others are not read.  Null texts count as empty.
    Events with equal numbers are taken in the order of kind, role and text.
    A null kind counts as ``message``; events of other kinds are ignored, and
    so are events of a message that was never opened.
    """
    log = events.select(
        "conv_id", F.col("seq").alias("_seq"), F.col("message_id"), F.coalesce("kind", F.lit("message")).alias("_kind"), "role", F.coalesce("text", F.lit("")).alias("_text")
    ).where(F.col("_kind").isin(*EVENT_KINDS))
    log = log.withColumn("_at", F.struct("_seq", F.array_position(F.array(*map(F.lit, EVENT_KINDS)), F.col("_kind")).alias("_rank"), "role", "_text"))
    message = Window.partitionBy("conv_id", "message_id")
    opened = F.min(F.when(F.col("_kind") == "message", F.col("_at"))).over(message)
    emptied = F.max(F.when(F.col("_kind") != "delta", F.col("_at"))).over(message)
    log = log.withColumns({"_opened": opened, "_emptied": emptied}).where(F.col("_opened").isNotNull())
    # A regeneration drops what was opened after its message and before itself.
    later = Window.partitionBy("conv_id").orderBy(F.col("_at").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = F.min(F.when(F.col("_kind") == "regenerate", F.col("_opened"))).over(later)
    log = log.withColumn("_cut", cut)
    dropped = F.max((F.col("_kind") == "message") & (F.col("_at") == F.col("_opened")) & (F.coalesce(F.col("_cut") < F.col("_opened"), F.lit(False))))
    parts = F.sort_array(F.collect_list(F.when(F.col("_at") >= F.col("_emptied"), F.struct("_at", "_text"))))
    return (
        log.groupBy("conv_id", "message_id", "_opened")
        .agg(dropped.alias("_dropped"), F.array_join(F.transform(parts, lambda part: part["_text"]), "").alias("text"))
        .where(~F.col("_dropped"))
        .select("conv_id", F.struct("_opened", "message_id").alias("opened"), F.col("_opened.role").alias("role"), "text")
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``learned``.

    ``learned`` has the start and length, in characters of ``formatted``, of
    every assistant text: the loss mask.  Marks inside texts and roles are
    escaped, and a line break in a role becomes ``<|n|>``.  A null role is
    rendered as an empty one.
    """
    head = F.concat(F.lit(START), F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("<|n|>")), F.lit("\n"))
    body = escape(F.col("text"))
    piece = F.struct("opened", F.concat(head, body, F.lit(f"{END}\n")).alias("piece"), F.length(head).alias("head"), F.length(body).alias("body"), (F.coalesce("role", F.lit("")) == LEARNED_ROLE).alias("learned"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(piece)).alias("_turns"))
    tail = len(END) + 1
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))
    spans = F.aggregate(
        F.transform("_turns", lambda t: F.struct(t["head"].alias("head"), t["body"].alias("body"), t["learned"].alias("learned"))),
        start,
        lambda done, t: F.struct(
            (done["at"] + t["head"] + t["body"] + tail).alias("at"),
            F.when(t["learned"], F.concat(done["spans"], F.array(F.struct((done["at"] + t["head"]).alias("start"), t["body"].cast("long").alias("length"))))).otherwise(done["spans"]).alias("spans"),
        ),
    )["spans"]
    return turns.select("conv_id", F.array_join(F.transform("_turns", lambda t: t["piece"]), "").alias("formatted"), spans.alias("learned"))


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation, as they were before rendering."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.partition("\n")
        turns.append((unescape(role.replace("<|n|>", "\n")), unescape(text.removesuffix(f"{END}\n"))))
    return turns


def digest(rendered: DataFrame) -> DataFrame:
    """Read rendered conversations back: their turns and learned texts, as counts and checksums."""
    from hashlib import sha256

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv_id, formatted, learned in frame.itertuples(index=False):
                turns = parse(formatted)
                loss = "".join(unescape(formatted[s["start"] : s["start"] + s["length"]]) for s in learned)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((conv_id, len(turns), sha256(said.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(formatted)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]).astype({"conv_id": frame["conv_id"].dtype})

    kind = rendered.schema["conv_id"].dataType.simpleString()
    return rendered.select("conv_id", "formatted", "learned").mapInPandas(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def as_events(conversations: DataFrame) -> DataFrame:
    """A table of finished turns as a log with one event for each row.

    Equal rows stay separate turns, and rows without a turn number come last.
    The numbering brings each conversation together, which is the one shuffle
    that folding and rendering need.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select("conv_id", F.coalesce("turn", F.lit(2**63 - 1)).alias("seq"), place.alias("message_id"), F.lit("message").alias("kind"), "role", "text")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Checksums of all conversations after rendering, read back from the rendered text."""
    return digest(render(fold_events(as_events(conversations))))

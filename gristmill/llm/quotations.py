"""Conversations rebuilt from messages that quote one another.

Replies carry what they answer as lines marked with ``>``, once for each level.
What is quoted is looked up among what messages wrote themselves: first all of it
together with what it answers, so that a phrase like "thank you" finds the right
one, and else line by line.  Following replies to their origin gives the
conversations, in which each message needs its own words only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.llm.storage import stored

_MARKS = re.compile(r"^(?:[ \t]*>)+")
_INTRODUCTION = re.compile(r"\bwrote:\s*$")
_PARSED = "message_id long, role string, text string, own array<string>, quoted array<struct<depth int, passage string>>, written binary, answered binary"


def parse_quotes(text: str | None) -> tuple[str, list[str], list[tuple[int, str]]]:
    """A message's own text, its own passages, and the quoted ones with their level.

    A passage is a line with its white space collapsed and A-Z read as a-z;
    blank ones don't count.  A line that ends in "wrote:" and stands before a
    deeper quotation belongs to it.
    """
    lines = (text or "").split("\n")
    marks = [m.group() if (m := _MARKS.match(line)) else "" for line in lines]
    depths = [mark.count(">") for mark in marks]
    kept, quoted = [], []
    for line, mark, depth, below in zip(lines, marks, depths, [*depths[1:], 0]):
        if below > depth and _INTRODUCTION.search(line):
            continue
        if not depth:
            kept.append(line)
        elif passage := _normal(line[len(mark) :]):
            quoted.append((depth, passage))
    return "\n".join(kept).strip(), [p for p in map(_normal, kept) if p], quoted


def _normal(line: str) -> str:
    return " ".join(line.split()).translate({c: c + 32 for c in range(65, 91)})


def _digest(passages: list[str], answers: list[str]) -> bytes | None:
    """Names a message by what it says and what it answers; None if it says nothing."""
    return hashlib.blake2b("\n".join([*passages, "", *answers]).encode(), digest_size=16).digest() if passages else None


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("depth", pa.int32()), ("passage", pa.string())]))
    for batch in batches:
        parts = [parse_quotes(t) for t in batch.column("text").to_pylist()]
        level = lambda quoted, depth: [p for d, p in quoted if d == depth]
        written = [_digest(own, level(q, 1)) for _, own, q in parts]
        answered = [_digest(level(q, 1), level(q, 2)) for _, _, q in parts]
        quoted = [[{"depth": d, "passage": p} for d, p in q] for _, _, q in parts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("message_id"), batch.column("role"), pa.array([p[0] for p in parts], pa.string()),
             pa.array([p[1] for p in parts], pa.list_(pa.string())), pa.array(quoted, kind),
             pa.array(written, pa.binary()), pa.array(answered, pa.binary())],
            ["message_id", "role", "text", "own", "quoted", "written", "answered"])


def link_quotations(messages: DataFrame) -> DataFrame:
    """Messages in conversations, without the text they quote.

    ``messages`` has ``message_id`` (ascending in time), ``role`` and ``text``.
    Returns one row for each id: ``conversation_id`` (the id of its first
    message), ``turn`` (replies between the two), ``message_id``, ``reply_to``,
    ``role`` and ``text``.  Ordered by turn and id, a conversation reads from
    question to answer.

    A message replies to the earliest one that wrote all it quotes at the first
    level, in answer to all it quotes at the second.  If there is none, it
    replies to the earliest that wrote a passage it quotes.  Of several, the lowest level of quotation counts, then the passage that the
    fewest messages wrote, then the longest.  One that quotes nothing known
    starts a conversation.  Of rows that repeat an id the first text counts, in code-point order; rows without an id are left out.
    """
    parsed = stored(messages.filter("message_id IS NOT NULL").groupBy(F.col("message_id").cast("long").alias("message_id"))
                    .agg(F.min(F.struct("text", "role")).alias("first")).select("message_id", "first.role", "first.text")
                    .mapInArrow(_parsed, _PARSED), "parsed-messages")

    # One row for each digest, however many wrote it, so a common phrase can't multiply rows.
    # A stored table is a plain input of the join, so Spark can split a message that very many quote.
    messages = stored(parsed.groupBy(F.col("written").alias("answered")).agg(F.min("message_id").alias("reply_to")), "whole-messages")
    whole = stored(parsed.select("message_id", "answered").join(messages, "answered").filter("reply_to < message_id")
                   .select("message_id", "reply_to"), "whole-replies")
    passages = stored(parsed.select("message_id", F.explode(F.array_distinct("own")).alias("passage"))
                      .groupBy(F.unhex(F.sha2("passage", 256)).alias("digest"))
                      .agg(F.min("message_id").alias("origin"), F.count(F.lit(1)).alias("writers")), "passages")
    quotes = parsed.join(whole, "message_id", "left_anti").select("message_id", F.inline("quoted")).select(
        "message_id", "depth", F.length("passage").alias("length"), F.unhex(F.sha2("passage", 256)).alias("digest"))
    found = quotes.join(passages, "digest").filter("origin < message_id")
    parents = whole.union(found.groupBy("message_id").agg(
        F.min(F.struct("depth", "writers", -F.col("length"), "origin"))["origin"].alias("reply_to")))

    # Each round doubles how far back a message looks, until it sees the first one.
    replies = stored(parsed.select("message_id").join(parents, "message_id", "left")
                     .select("message_id", "reply_to", F.coalesce("reply_to", "message_id").alias("seen"),
                             F.col("reply_to").isNotNull().cast("long").alias("turn")), "replies")
    back, looking = replies.filter("reply_to IS NULL"), replies.filter("reply_to IS NOT NULL")
    while not looking.isEmpty():
        further = back.withColumn("first", F.lit(True)).union(looking.withColumn("first", F.lit(False))).select(
            F.col("message_id").alias("seen"), F.col("seen").alias("_seen"), F.col("turn").alias("_turn"), "first")
        after = stored(looking.join(further, "seen").select(
            "message_id", "reply_to", F.col("_seen").alias("seen"), (F.col("turn") + F.col("_turn")).alias("turn"), "first"), "replies")
        back, looking = back.union(after.filter("first").drop("first")), after.filter("NOT first").drop("first")
    return (back.join(parsed.select("message_id", "role", "text"), "message_id")
            .select(F.col("seen").alias("conversation_id"), "turn", "message_id", "reply_to", "role", "text"))

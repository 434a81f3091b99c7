"""Removing passages that stand in an earlier document already.

Every byte goes that is covered by a string of ``LENGTH`` bytes which a
document with a smaller id has too.  Comparing all such strings would move many
times the corpus, so texts are parsed into phrases first, by a rolling hash:
a string's trigger is the least hash of the short strings inside it, and
neighbouring strings with one trigger make a phrase.  Equal strings have equal
triggers wherever they stand, so copied text falls into the same phrases.

1. Phrases whose trigger occurs in one document only are done: nothing in them
   is repeated.  That is most of a corpus.
2. The others form a dictionary of different phrases.  If all phrases of a
   trigger are equal, their strings are equal as well, and the document where
   the phrase comes first keeps them.
3. Only where different phrases share a trigger, at the ends of copied
   passages, do the strings inside them matter.  The suffix array of the
   dictionary puts equal strings side by side, and the parse in the order of
   its phrases tells which document has each phrase first; together they give
   the strings in corpus order.  Neighbouring phrases overlap, so that each
   string stands whole in one phrase and the parse needs no deeper order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.blocks import answers_of, ask, bucket_bits, pack, questions, unpack
from gristmill.llm.words import Texts, mixed, prefix_hashes, rolling_hashes, span_hashes, texts_of
from gristmill.sources.tables import table_path

#: Bytes of the strings that count as repeated, and of those whose hashes are the triggers.
LENGTH, TRIGGER = 50, 16
#: A phrase has at most so many strings, and so many bytes.
STRINGS = LENGTH - TRIGGER + 1
SPAN = STRINGS + LENGTH - 1
#: About so many phrases are put in order at a time.
PART = 8_192


class Phrases(NamedTuple):
    """Runs of strings with one trigger: ``first`` to ``last`` are where strings start."""

    texts: Texts
    ids: np.ndarray  # by text; a text without an id counts as the last of all
    sums: np.ndarray
    trigger: np.ndarray
    first: np.ndarray
    last: np.ndarray
    id: np.ndarray


def _least_ahead(values: np.ndarray, n: int) -> np.ndarray:
    """The least of each ``n`` values in a row."""
    width = 1
    while 2 * width <= n:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (n - width)], values[n - width :]) if width < n else values


def _phrases(rows: pa.RecordBatch) -> Phrases:
    texts = texts_of(rows.column("text"))
    ids = rows.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
    sums = prefix_hashes(texts.data)
    n = len(texts.data) - LENGTH + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Phrases(texts, ids, sums, none.astype(np.uint64), none, none, none)
    trigger = _least_ahead(rolling_hashes(sums, TRIGGER), LENGTH - TRIGGER + 1)
    # A string that would run on into the next text is none.
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = True
    beyond = (texts.offsets[1:, None] - np.arange(1, LENGTH)).reshape(-1)
    inside[beyond[(beyond >= 0) & (beyond < n)] + 1] = False
    change = np.ones(n + 1, bool)
    change[1:-1] = trigger[1:] != trigger[:-1]
    first = np.flatnonzero(inside[1:-1] & (change[:-1] | ~inside[:-2]))
    last = np.flatnonzero(inside[1:-1] & (change[1:] | ~inside[2:]))
    # Only text that repeats itself at once has longer runs; they make several phrases.
    parts = (last - first) // STRINGS + 1
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(first, parts) + nth * STRINGS
    last = np.minimum(first + STRINGS - 1, np.repeat(last, parts))
    # The least of many hashes is small; mixed again, triggers spread evenly over the buckets.
    return Phrases(texts, ids, sums, mixed(trigger[first]), first, last, ids[np.searchsorted(texts.offsets, first, "right") - 1])


def _grouped(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by the keys: the order, where each group of equal keys starts, and each element's group."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), group


def _least(values: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(values[order], starts) if len(starts) else values[:0]


# Triggers: does more than one document have it?

def _ask_triggers(phrases: Phrases) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    order, starts, group = _grouped(phrases.trigger)
    low, high = _least(phrases.id, order, starts), -_least(-phrases.id, order, starts)
    return phrases.trigger[order[starts]], [(low != high).astype(np.uint8)], group


def _repeated(keys: np.ndarray, _: np.ndarray, several: np.ndarray) -> list[np.ndarray]:
    # A block names a trigger once, so two of them are two blocks, with documents of their own.
    _, which, n = np.unique(keys, return_inverse=True, return_counts=True)
    return [(n[which] > 1) | (np.bincount(which, several)[which] > 0)]


# Phrases: which document has it first, and has the trigger other phrases too?

def _ask_phrases(phrases: Phrases) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    content = span_hashes(phrases.sums, phrases.first, phrases.last + LENGTH)
    order, starts, group = _grouped(phrases.trigger, content)
    at = order[starts]
    return phrases.trigger[at], [content[at], _least(phrases.id, order, starts)], group


# Blocks know their own documents, so it is enough to tell them whether any other has an earlier one.
_EARLIER, _DIFFER = 1, 2


def _first_of_phrase(keys: np.ndarray, _: np.ndarray, content: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    order, starts, group = _grouped(keys, content)
    _, which, n = np.unique(keys[order[starts]], return_inverse=True, return_counts=True)
    return [_EARLIER * (_least(ids, order, starts)[group] < ids) + _DIFFER * (n[which] > 1)[group]]


# Strings, where phrases differ: which document has each of a phrase's strings first?

_PHRASE = np.dtype(f"V{SPAN}")
_NOBODY = np.iinfo(np.int64).max
#: The answer for a phrase has a bit for each of its strings.
_BITS = np.arange(STRINGS, dtype=np.uint64)


def _ask_strings(phrases: Phrases) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    keys, (_, ids), group = _ask_phrases(phrases)
    at = np.zeros(len(keys), np.int64)
    at[group] = np.arange(len(group))
    # The bytes of each different phrase, with zeros to the full length.
    place = phrases.first[at][:, None] + np.arange(SPAN)
    inside = place < (phrases.last[at] + LENGTH)[:, None]
    data = np.append(phrases.texts.data, np.uint8(0))
    text = np.where(inside, data[np.minimum(place, len(data) - 1)], np.uint8(0))
    n = phrases.last[at] - phrases.first[at] + 1
    return keys, [text.view(_PHRASE).reshape(-1), n.astype(np.uint8), ids], group


def _dictionary_suffixes(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``places`` in the dictionary ``data``, and where strings of ``LENGTH`` bytes change in it."""
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[places].view(f"S{LENGTH}").reshape(-1)
    order = np.argsort(strings)
    strings = strings[order]
    new = np.ones(len(order), bool)
    new[1:] = strings[1:] != strings[:-1]
    return order, np.flatnonzero(new)


def _earlier(text: np.ndarray, n: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Of the ``n`` strings in each phrase, bits of those that a document with a smaller id has too."""
    # The parse in the order of its phrases: which occurrences are the same phrase, and the first document of each.
    phrase = np.lexsort((n, text))
    new = np.ones(len(phrase), bool)
    new[1:] = (text[phrase[1:]] != text[phrase[:-1]]) | (n[phrase[1:]] != n[phrase[:-1]])
    starts = np.flatnonzero(new)
    of = np.empty(len(phrase), np.int64)
    of[phrase] = np.cumsum(new) - 1
    own, ids, n = ids, _least(ids, phrase, starts), n[phrase[starts]]
    # The dictionary's suffixes in order: equal strings stand together, whatever phrases they are in.
    held = np.arange(STRINGS) < n[:, None]
    row, column = np.nonzero(held)
    order, runs = _dictionary_suffixes(text[phrase[starts]].view(np.uint8), row * SPAN + column)
    least = _least(ids[row], order, runs)
    first = np.full(held.shape, _NOBODY)
    first[row[order], column[order]] = np.repeat(least, np.diff(np.append(runs, len(order))))
    return ((first[of] < own[:, None]).astype(np.uint64) << _BITS).sum(axis=1, dtype=np.uint64)


def _first_of_string(keys: np.ndarray, _: np.ndarray, text: np.ndarray, n: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    # Phrases with different triggers share no string, so some triggers at a time will do.
    order = np.argsort(keys)
    by_trigger = keys[order]
    cuts = np.unique(np.append(np.searchsorted(by_trigger, by_trigger[::PART]), len(keys)))
    earlier = np.empty(len(keys), np.uint64)
    for a, b in pairwise(cuts):
        at = order[a:b]
        earlier[at] = _earlier(text[at], n[at], ids[at])
    return [earlier]


def _string_starts(phrases: Phrases) -> np.ndarray:
    n = phrases.last - phrases.first + 1
    return np.arange(n.sum()) + np.repeat(phrases.first - (np.cumsum(n) - n), n)


def _some(phrases: Phrases, which: np.ndarray) -> Phrases:
    return phrases._replace(**{c: getattr(phrases, c)[which] for c in ("trigger", "first", "last", "id")})


_FLAGS, _STRINGS = [np.uint8], [np.uint64]


def _narrowed(batch: pa.RecordBatch, row: int) -> tuple[Phrases, Phrases | None, np.ndarray | None]:
    """A block's phrases as far as the answers in the batch go: those still open, and
    those settled with whether an earlier document has them."""
    phrases, settled, again = _phrases(unpack(batch.column("rows")[row])), None, None
    names = batch.schema.names
    if "repeated" in names:
        repeated, = answers_of(batch.column("repeated")[row], _FLAGS)
        phrases = _some(phrases, repeated[_ask_triggers(phrases)[2]] > 0)
    if "phrases" in names:
        flags, = answers_of(batch.column("phrases")[row], _FLAGS)
        _, (_, least), group = _ask_phrases(phrases)
        open_ = flags[group] & _DIFFER > 0
        again = ((flags[group] & _EARLIER > 0) | (least[group] < phrases.id))[~open_]
        settled, phrases = _some(phrases, ~open_), _some(phrases, open_)
    return phrases, settled, again


def _questions(question, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, values, _ = question(_narrowed(batch, row)[0])
                yield questions(batch.column("block")[row].as_py(), keys, values, bits)
    return run


def _results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            phrases, settled, settled_again = _narrowed(batch, row)
            earlier, = answers_of(batch.column("strings")[row], _STRINGS)
            _, (_, least), group = _ask_phrases(phrases)
            place = phrases.first[:, None] + np.arange(STRINGS)
            again = (earlier[group][:, None] >> _BITS & np.uint64(1) > 0) | (least[group] < phrases.id)[:, None]
            again &= place <= phrases.last[:, None]
            starts = np.concatenate([place[again], _string_starts(_some(settled, settled_again))])
            data, offsets = phrases.texts
            depth = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + LENGTH, minlength=len(data) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            begins[inner] = gone[inner]
            count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
            sums = [hashlib.sha256(data[a:b][~gone[a:b]].tobytes()).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [unpack(batch.column("rows")[row]).column("doc_id"), *[pa.array(x.astype(np.int64)) for x in (np.diff(offsets), count(gone), count(begins))], pa.array(sums)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text when bytes repeated from earlier documents go.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes) and
    ``kept_sha256`` (of the other bytes, put together).  Strings are judged on
    the texts as they came, in UTF-8.  NULL texts count as empty.  Rows with
    one id never take from each other, and rows without an id come last.
    """
    blocks, parts = pack(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), 1 << 20)
    bits = bucket_bits(blocks)

    def answered(known: DataFrame, name: str, question, answer, asked: list[type], types: list[type]) -> DataFrame:
        answers = ask(known, _questions(question, bits), answer, asked, types, parts).withColumnRenamed("answers", name)
        return known.join(answers, "block", "left")

    known = blocks.select("block", "rows")
    known = answered(known, "repeated", _ask_triggers, _repeated, [np.uint8], _FLAGS)
    known = answered(known, "phrases", _ask_phrases, _first_of_phrase, [np.uint64, np.int64], _FLAGS)
    known = answered(known, "strings", _ask_strings, _first_of_string, [_PHRASE, np.uint8, np.int64], _STRINGS)
    return known.mapInArrow(_results, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the ``documents`` table."""
    return remove_repeats(spark.read.parquet(table_path(data_dir, "documents")))

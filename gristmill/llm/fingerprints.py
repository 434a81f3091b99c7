"""Near-duplicate documents by 64-bit fingerprints.

Every run of three words casts a vote on each bit of its document's
fingerprint, so alike texts get fingerprints that differ in few bits.

Two fingerprints that differ in at most two bits have at least six of their
eight bytes in common, each in its place.  An index lists fingerprints by the
bytes at certain places; those that meet in a list are tallied by the bytes
they share, and pairs with six or more are compared bit by bit.  A list is
named by four bytes, chosen so that every pair to be found meets in one.  A
crowded list is dealt out anew by two more bytes, which leaves no more than
65,536 different fingerprints in one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gristmill.llm.components import connected_components
from gristmill.llm.storage import stored
from gristmill.llm.words import texts_of
from gristmill.sources.tables import table_path

SEED, RUN = 42, 3
#: Bits in which linked fingerprints may differ, and the bytes that they then share.
APART, SHARED = 2, 6
#: Fingerprints in a list before it is dealt out by two more bytes.
CROWD = 1024
#: Bytes of text whose words are in memory at once.
PORTION = 1 << 20


def _mask(places: tuple[int, ...]) -> int:
    """The bits of the bytes at ``places``, as a signed 64-bit number."""
    mask = sum(0xFF << (8 * p) for p in places)
    return mask - (1 << 64) if mask >> 63 else mask


#: Two differing bytes touch at most two of four pairs of bytes, so the other two pairs are equal.
_LISTS = [_mask((2 * a, 2 * a + 1, 2 * b, 2 * b + 1)) for a, b in combinations(range(4), 2)]
_FINER = [_mask(places) for places in combinations(range(8), SHARED)]


def _runs(text: bytes) -> Iterator[list[bytes]]:
    """Runs of words in lower case (A-Z only), with repeats, from a portion of the text at a time."""
    words, found, at = [], False, 0
    while at < len(text):
        space = re.compile(rb"\s").search(text, at + PORTION)
        to = space.start() if space else len(text)
        words = words[-(RUN - 1):] + text[at:to].lower().split() if found else words + text[at:to].lower().split()
        at = to
        if len(words) >= RUN:
            found = True
            yield list(map(b" ".join, zip(*(words[k:] for k in range(RUN)))))
    if words and not found:
        yield [b" ".join(words)]


def fingerprint(text: bytes) -> int:
    """The bits set in more than half of the hashes of a text's runs of words; 0 for a text without words."""
    votes, n = np.zeros(64, np.int64), 0
    for runs in _runs(text):
        hashes = np.fromiter((xxh64_intdigest(r, SEED) for r in runs), "<u8", len(runs))
        for k in range(0, len(hashes), 1 << 16):
            votes += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, ends = texts_of(batch.column("text"))
        prints = [fingerprint(data[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "bits"])


def _groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first member that each of ``n`` members is linked to, directly or not."""
    first = np.arange(n)
    while (first[a] != first[b]).any():
        least = np.minimum(first[a], first[b])
        np.minimum.at(first, first[a], least)
        np.minimum.at(first, first[b], least)
        while (first != first[first]).any():
            first = first[first]
    return first


def _tally(ids: np.ndarray, bits: np.ndarray, lists: np.ndarray) -> pa.RecordBatch:
    """Links that join what hangs together in each list; members of a list are neighbours."""
    left, right, at, step = [], [], np.arange(len(ids)), 0
    while len(at):
        step += 1
        at = at[at + step < len(ids)]
        at = at[lists[at] == lists[at + step]]
        differing = bits[at] ^ bits[at + step]
        near = at[(differing.view(np.uint8).reshape(-1, 8) == 0).sum(1) >= SHARED]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= APART]
        left.append(near)
        right.append(near + step)
    first = _groups(len(ids), np.concatenate([[], *left]).astype(int), np.concatenate([[], *right]).astype(int))
    joined = np.flatnonzero(first != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[first[joined]])], ["a", "b"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by list in, links within each list out."""
    held = np.zeros((4, 0), np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            held = np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
        starts = np.ones(held.shape[1], bool)
        starts[1:] = (held[2:, 1:] != held[2:, :-1]).any(0)
        # The last list may go on in the next batch.
        whole = held.shape[1] if batch is None else int(np.flatnonzero(starts)[-1]) if len(starts) else 0
        yield _tally(held[0, :whole], held[1, :whole].view(np.uint64), np.cumsum(starts[:whole]))
        held = held[:, whole:]


def _indexed(prints: DataFrame) -> DataFrame:
    """Fingerprints in their lists: ``id, bits, mask, shared``."""
    masks = lambda values: F.array(*[F.lit(m).cast("long") for m in values])
    listed = lambda df, m: df.select("id", "bits", F.explode(m).alias("mask")).withColumn("shared", F.col("bits").bitwiseAND(F.col("mask")))
    rows = listed(prints, masks(_LISTS))
    crowded = stored(rows.groupBy("mask", "shared").count().filter(F.col("count") > CROWD).select("mask", "shared"), "crowded-lists")
    finer = F.filter(masks(_FINER), lambda m: m.bitwiseAND(F.col("mask")) == F.col("mask"))
    dealt = listed(rows.join(crowded, ["mask", "shared"], "left_semi"), finer)
    return rows.join(crowded, ["mask", "shared"], "left_anti").select("id", "bits", "mask", "shared").union(dealt.distinct())


def similar_fingerprints(docs: DataFrame) -> DataFrame:
    """Documents grouped by fingerprints that differ in at most two bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id that links lead
    to.  Texts with fewer than three words count as one run; those without any,
    NULL included, have fingerprint zero and are linked like others.  Rows that
    repeat an id are judged by their own text.  Rows without an id belong to the
    group of their fingerprint, if a row with an id has it.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    printed = stored(docs.mapInArrow(_fingerprints, "doc_id long, bits long"), "fingerprints")
    # Equal fingerprints share one representative.
    prints = stored(printed.filter("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    lists = _indexed(prints).repartition("mask", "shared").sortWithinPartitions("mask", "shared")
    groups = connected_components(lists.mapInArrow(_links, "a long, b long"))
    found = prints.join(groups, "id", "left").select("bits", F.coalesce("component_id", "id").alias("component_id"))
    found = stored(found, "fingerprint-groups")  # a plain input, so Spark can split a fingerprint that many share
    return printed.join(found, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of each document of the ``documents`` table."""
    return similar_fingerprints(spark.read.parquet(table_path(data_dir, "documents")))

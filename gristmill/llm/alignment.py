"""Which tokens of two tokenizers cover the same text, and how usual that is.

Both tokenizers' tokens are laid over a text by their bytes.  Tokens that
overlap are linked, and places where tokens of both end cut them into groups.
A pair of token ids counts once for each document that links it.

Texts are encoded once and kept as ids.  The pairs that occur are numbered by a
perfect hash, which lets a task count in a plain vector.  The vectors are added
up in a tree, and a second pass aligns the documents again and looks up the
count of each of their links.  Pairs are taken a bounded number at a time, by
ranges of the first tokenizer's ids, so what a task holds doesn't grow with the
corpus.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.perfect_hash import PerfectHash
from gristmill.llm.storage import stored
from gristmill.llm.tokenizing import encoder, tokenizer_definition
from gristmill.llm.words import Texts, text_blocks
from gristmill.sources.tables import table_path

#: Pairs that are counted and looked up at a time, but for those of one more id.
PAIRS = 1 << 22
#: Counts in a row of a task's vector, and rows that are added up in one task.
CHUNK, FAN = 1 << 16, 64
#: Bytes of text that a worker encodes with both tokenizers at once.
PORTION = 1 << 20

_TOKENS = "block long, doc_ids array<bigint>, n_a array<bigint>, n_b array<bigint>, a binary, b binary"
_FIGURES = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Tokenizers:
    """Two tokenizers that encode the same texts."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.first = encoder(definition, names=False)
        self.second = SentencePieceProcessor(model_proto=model)
        ids = range(self.second.vocab_size())
        self.bytes_b = pa.array([bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("\u2581", " ").encode()
                                 for i, p in zip(ids, map(self.second.id_to_piece, ids))], pa.large_binary())

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of each token of both; names of special tokens never occur and have none."""
        letters = _byte_letters()
        vocabulary = self.first.tokenizer.get_vocab()
        special = {t.content for t in self.first.tokenizer.get_added_tokens_decoder().values()}
        size_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            size_a[i] = 0 if token in special else len(bytes(letters[c] for c in token))
        return size_a, np.diff(np.frombuffer(self.bytes_b.buffers()[1], np.int64))

    def encode(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Ids by the first and second tokenizer, and their numbers for each text.

        Both read a text with a space before it.  An empty text has no ids, and
        neither has one whose bytes the second tokenizer changes; the first keeps all.
        """
        data = np.insert(texts.data, texts.offsets[:-1], 0x20)
        ends = texts.offsets[1:] + np.arange(1, len(texts.offsets))
        a, n_a = self.first.encode(Texts(data, np.append(0, ends)), 0)
        a, n_a = np.delete(a, np.cumsum(n_a) - 1), n_a - 1
        text = data.tobytes()
        pieces = self.second.encode([text[i + 1 : j].decode() for i, j in zip([0, *ends], ends)], num_threads=1)
        n_b = np.array([len(p) for p in pieces], np.int64)
        b = np.concatenate([np.zeros(0, np.uint32), *(np.array(p, np.uint32) for p in pieces)])
        spelled, to = _taken(self.bytes_b, b, np.cumsum(n_b))
        same = np.array([j - i > 1 and spelled[k:m] == text[i:j] for i, j, k, m in zip([0, *ends], ends, [0, *to], to)])
        return a[np.repeat(same, n_a)], b[np.repeat(same, n_b)], n_a * same, n_b * same


class Aligner:
    """Lays the tokens of two tokenizers over each other, knowing only how many bytes each has."""

    def __init__(self, size_a: np.ndarray, size_b: np.ndarray):
        self.size_a, self.size_b = size_a, size_b

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where tokens of ``a`` and ``b`` overlap: the id pair and end byte of each such place."""
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        # Between two neighbouring ends lies one token of each side, and every link has one such place.
        ends = np.zeros(int(ends_a[-1]) + 1 if len(a) else 0, bool)
        ends[ends_a] = ends[ends_b] = True
        ends = np.flatnonzero(ends)
        pairs = a[np.searchsorted(ends_a, ends)].astype(np.uint64) << np.uint64(32) | b[np.searchsorted(ends_b, ends)]
        return pairs, ends, ends_a, ends_b

    def groups(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, to: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids as text, group by group (``a1,a2|b1;``), and where this ends after ``to`` tokens of both."""
        last_a, last_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, np.flatnonzero(last_b) + 1)[group_a]] = 3 * a.astype(np.int64) + last_a
        order[np.arange(len(b)) + (np.flatnonzero(last_a) + 1)[group_b]] = 3 * b.astype(np.int64) + 2 * last_b
        return _taken(_listed(max(len(self.size_a), len(self.size_b))), order, to)


@lru_cache(maxsize=1)
def _listed(n: int) -> pa.Array:
    """Every id as text with each mark that can follow it in a list of groups."""
    return pa.array([f"{i}{mark}" for i in range(n) for mark in ",|;"], pa.large_string())


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable bytes for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


def _taken(values: pa.Array, order: np.ndarray, to: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The chosen values end to end, and where this ends after the first ``to`` values."""
    taken = values.take(pa.array(order))
    _, ends, data = taken.buffers()
    return data.to_pybytes() if data else b"", np.frombuffer(ends, np.int64)[to] if len(taken) else np.zeros(len(to), np.int64)


def _per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the values of each text, which end at ``ends``."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[ends], prepend=0)


@lru_cache(maxsize=1)
def tokenizers(definition: str, model: bytes) -> Tokenizers:
    """The worker's tokenizers, kept from task to task."""
    return Tokenizers(definition, model)


def _encode(definition: str, model: bytes):
    """Blocks of texts as ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for rows, texts in text_blocks(batches, limit=PORTION):
            a, b, n_a, n_b = tokenizers(definition, model).encode(texts)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (rows.column("doc_id"), pa.array(n_a), pa.array(n_b))]
            yield pa.RecordBatch.from_arrays([pa.array([block]), *lists, *(pa.array([pa.compress(x.tobytes(), "zstd", asbytes=True)], pa.binary()) for x in (a, b))],
                                             ["block", "doc_ids", "n_a", "n_b", "a", "b"])
            block += 1
    return run


class _Passes:
    """What tasks do with blocks of ids."""

    def __init__(self, aligner: Aligner):
        self.aligner = aligner

    def _blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for k in range(batch.num_rows):
                n_a, n_b = (batch.column(c)[k].values.to_numpy() for c in ("n_a", "n_b"))
                a, b = (np.frombuffer(pa.decompress(batch.column(c)[k].as_buffer(), 4 * int(n.sum()), "zstd"), np.uint32)
                        for c, n in (("a", n_a), ("b", n_b)))
                pairs, ends, ends_a, ends_b = self.aligner.links(a, b)
                # Links of a text end where its last token does.
                last = np.append(0, ends_a)[np.cumsum(n_a)]
                yield batch.slice(k, 1), a, b, n_a, n_b, pairs, ends_a, ends_b, np.searchsorted(ends, last, "right")

    def pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The different pairs of a task."""
        seen = np.zeros(0, np.uint64)
        for _, _, _, _, _, pairs, *_ in self._blocks(batches):
            seen = np.union1d(seen, pairs)
            if len(seen) > PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64))], ["pair"])
                seen = seen[:0]
        yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64))], ["pair"])

    def count(self, table: Broadcast):
        """A task's vector: in how many of its documents each pair is linked."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(table.value.keys) + 1, np.int64)  # the last is for pairs of other ranges
            for *_, pairs, _, _, to in self._blocks(batches):
                at = table.value.find(pairs) % len(total)
                once = np.unique(np.repeat(np.arange(len(to)), np.diff(to, prepend=0)) * len(total) + at)
                total += np.bincount(once % len(total), minlength=len(total))
            for k in range(0, len(total), CHUNK):
                yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([k // CHUNK]),
                                                  pa.array([total[k : k + CHUNK].tobytes()], pa.binary())], ["leaf", "chunk", "counts"])
        return run

    def look_up(self, table: Broadcast, counts: Broadcast):
        """Figures of each document, with the counts of those of its links that are in ``table``."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, best = counts.value
            for row, a, b, n_a, n_b, pairs, ends_a, ends_b, to in self._blocks(batches):
                at = table.value.find(pairs)
                shared = np.isin(ends_a, ends_b, assume_unique=True)
                groups, ends = self.aligner.groups(a, b, ends_a, ends_b, np.cumsum(n_a + n_b))
                digests = [hashlib.sha256(groups[i : j - 1]).hexdigest() if j > i else "" for i, j in zip([0, *ends], ends)]
                figures = [n_a, n_b, _per_text(shared, np.cumsum(n_a)), np.diff(to, prepend=0), _per_text(best[at], to), _per_text(count[at], to)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(to), row.column("block")[0].as_py())), pa.array(np.arange(len(to))), row.column("doc_ids")[0].values,
                     *map(pa.array, figures), pa.array(digests, pa.string())],
                    ["block", "at", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
        return run


def _summed(vectors: DataFrame) -> np.ndarray:
    """Add up the tasks' vectors, some at a time, until one is left."""
    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in rows.column("counts"))
        return pa.table({"leaf": [rows.column("leaf")[0].as_py() // FAN], "chunk": rows.column("chunk")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "leaf long, chunk long, counts binary"
    vectors = stored(vectors, "pair-counts")
    leaves = (vectors.agg(F.max("leaf")).first()[0] or 0) + 1
    while True:
        vectors = vectors.groupBy(F.floor(F.col("leaf") / FAN), "chunk").applyInArrow(add, schema)
        leaves = -(-leaves // FAN)
        if leaves == 1:
            chunks = vectors.toPandas().sort_values("chunk")["counts"]
            return np.frombuffer(b"".join(chunks), np.int64)


def _ranges(pairs: DataFrame) -> list[tuple[int, int]]:
    """Ranges of first ids with about ``PAIRS`` pairs each."""
    held = pairs.groupBy(F.shiftright("pair", 32).alias("id")).count().toPandas().sort_values("id")  # as many rows as ids
    piece = held["count"].cumsum() // PAIRS
    starts = [0, *map(int, held["id"][piece.diff() > 0])]
    return list(zip(starts, [*starts[1:], 1 << 31]))


def token_links(docs: DataFrame, tokenizer_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers lie over each text of ``docs``.

    The first is a byte-level tokenizer file of the tokenizers library, the
    second a sentencepiece model; both read the text with a space before it.
    They default to files in the folder that ``TOKENIZER_DIR`` names.  Returns
    one row per row of ``docs``: ``doc_id``, the numbers of tokens (``n_a``,
    ``n_b``), groups and links, ``n_best`` links whose pair is in as many
    documents as any of the first token's pairs, ``count_sum``, the documents of
    all links' pairs, and a SHA-256 of the grouped ids.

    Texts that are NULL or empty, or that the second tokenizer changes, have no
    tokens: their figures are 0 and their digest is ''.  Each row counts as a
    document, also where ids are NULL or repeated.
    """
    sc = docs.sparkSession.sparkContext
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        files = tokenizer_definition(tokenizer_file), f.read()
    passes = _Passes(Aligner(*Tokenizers(*files).sizes()))
    tokens = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_encode(*files), _TOKENS), "token-ids")
    pairs = stored(tokens.mapInArrow(passes.pairs, "pair long").distinct(), "token-pairs")
    found = []
    for low, high in _ranges(pairs):
        keys = pairs.filter(F.shiftright("pair", 32).between(low, high - 1)).toPandas()["pair"].to_numpy(np.int64)
        table = sc.broadcast(PerfectHash(keys.view(np.uint64)))
        # A vector is as long whatever a task reads, so there are only some for each core.
        few = tokens.coalesce(4 * sc.defaultParallelism)
        counts = _summed(few.mapInArrow(passes.count(table), "leaf long, chunk long, counts binary"))[:-1]
        best = pd.Series(counts).groupby(table.value.keys >> np.uint64(32)).transform("max").to_numpy() == counts
        # The last entry is for pairs of other ranges, which count there.
        looked_up = sc.broadcast((np.append(counts, 0), np.append(best, False)))
        found.append(tokens.mapInArrow(passes.look_up(table, looked_up), f"block long, at long, doc_id long, {_FIGURES}"))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    in_all = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    total = every.groupBy("block", "at").agg(*[F.first(c).alias(c) for c in in_all], *[F.sum(c).alias(c) for c in ("n_best", "count_sum")])
    return total.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token links of each document of the ``documents`` table."""
    return token_links(spark.read.parquet(table_path(data_dir, "documents")))

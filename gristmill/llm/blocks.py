"""Asking the whole corpus about hashes, block by block.

Some operators need to know of each of a document's many short pieces how often
or where it occurs elsewhere.  A row for each piece would be far larger than
the corpus.  Here documents are packed in blocks of some megabytes.  A block
sends each of its different hashes once, sorted and in packed arrays, to the
bucket that the hash belongs to; the bucket looks at what all blocks sent and
answers each in the order it asked.  A hash that is everywhere still comes only
once from each block.

The packed blocks and the answers are tables bucketed alike by block number, so
they are joined without moving either again.  A task holds all blocks of a part
at once, so larger corpora have more parts, not larger ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.llm.words import text_blocks

BLOCK_BYTES = 2 << 20
#: Text in each part of the tables, about.
PART_BYTES = 16 << 20


def _pack(block_bytes: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for rows, _ in text_blocks(batches, limit=block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write_batch(rows)
            ids = rows.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "doc_ids", "rows"])
            number += 1
    return run


def _parts(docs: DataFrame) -> int:
    """Parts for all the text, and at least the session's number of shuffle partitions."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))


def _by_block(df: DataFrame, name: str, compression: str, parts: int) -> DataFrame:
    """Write ``df``, partitioned by ``block``, as a table with a bucket for each partition, and read it back."""
    spark = df.sparkSession
    name = f"{name}_{uuid.uuid4().hex}"
    df.write.bucketBy(parts, "block").option("compression", compression).saveAsTable(name)
    return spark.table(name)


def pack(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Write ``docs`` (``doc_id`` long, ``text``) as a table of blocks: ``block, doc_ids, rows``.

    Returns the table and its number of parts, which ``ask`` takes.
    A task needs some 100 times ``block_bytes`` of memory for a block.
    """
    packed = docs.mapInArrow(_pack(block_bytes), "block long, doc_ids array<bigint>, rows binary")
    parts = _parts(docs)
    return _by_block(packed.repartition(parts, "block"), "text_blocks", "none", parts), parts


def unpack(rows: pa.Scalar) -> pa.RecordBatch:
    """The documents of a block."""
    return pa.ipc.open_stream(rows.as_buffer()).read_next_batch()


def planes(values: np.ndarray) -> bytes:
    """Numbers as bytes, all highest bytes together and so on, which compresses well.

    Elements that are byte strings (of a void type) stay as they are.
    """
    if values.dtype.kind == "V":
        return values.tobytes()
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def numbers(data: pa.Scalar | bytes, dtype: type) -> np.ndarray:
    """The numbers that ``planes`` wrote."""
    data = np.frombuffer(data.as_buffer() if isinstance(data, pa.Scalar) else data, np.uint8)
    if np.dtype(dtype).kind == "V":
        return data.view(dtype)
    return np.ascontiguousarray(data.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).reshape(-1)


def bucket_bits(blocks: DataFrame) -> int:
    """Leading bits of a hash that name its bucket: a quarter to half as many buckets as blocks, at least 32."""
    return max(7, (blocks.count() - 1).bit_length()) - 2


def questions(block: int, keys: np.ndarray, values: list[np.ndarray], bits: int) -> pa.RecordBatch:
    """One row for each bucket: the block's sorted ``keys`` there, and the ``values`` that go with them."""
    edges = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(edges))
    cut = lambda x: pa.array([planes(x[edges[b] : edges[b + 1]]) for b in full], pa.binary())
    steps = np.diff(keys, prepend=np.uint64(0))
    steps[edges[full]] = keys[edges[full]]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(np.full(len(full), block)), cut(steps), *map(cut, values)],
                                      ["bucket", "block", "keys", *[f"v{k}" for k in range(len(values))]])


def ask(blocks: DataFrame, question: Callable, answer: Callable, asked: list[type], answered: list[type], parts: int) -> DataFrame:
    """Let all blocks ask and all buckets answer; returns a table ``block, answers`` of the blocks that asked.

    ``question`` maps the blocks' batches to ``questions`` rows with values of
    the types ``asked``.  ``answer(keys, sender, *values)`` gets all that
    came to a bucket, block after block, and returns an array of each type in
    ``answered``, in the same order.
    """
    columns = "".join(f", v{k} binary" for k in range(len(asked)))

    def reply(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(numbers(x, np.uint64), dtype=np.uint64) for x in table.column("keys")]
        values = [np.concatenate([numbers(x, t) for x in table.column(f"v{k}")]) for k, t in enumerate(asked)]
        n = np.array([len(k) for k in keys])
        found = answer(np.concatenate(keys), np.repeat(np.arange(len(n)), n), *values)
        ends = np.cumsum(n)
        cut = lambda x: pa.array([planes(x[b - m : b]) for b, m in zip(ends, n)], pa.binary())
        return pa.table([table.column("block"), table.column("bucket"), *[cut(f.astype(t)) for f, t in zip(found, answered)]],
                        ["block", "bucket", *[f"a{k}" for k in range(len(answered))]])

    sent = blocks.mapInArrow(question, f"bucket int, block long, keys binary{columns}")
    replies = sent.groupBy("bucket").applyInArrow(reply, "block long, bucket int" + "".join(f", a{k} binary" for k in range(len(answered))))
    answers = F.sort_array(F.collect_list(F.struct("bucket", *[f"a{k}" for k in range(len(answered))])))
    replies = replies.repartition(parts, "block")
    return _by_block(replies.groupBy("block").agg(answers.alias("answers")), "block_answers", "zstd", parts)


def answers_of(answers: pa.Scalar, types: list[type]) -> list[np.ndarray]:
    """The answers to a block's keys, in the order of all its sorted keys."""
    if not answers.is_valid or not len(answers.values):
        return [np.zeros(0, t) for t in types]
    return [np.concatenate([numbers(x, t) for x in answers.values.field(f"a{k}")]) for k, t in enumerate(types)]

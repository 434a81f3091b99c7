"""A corpus as compressed token ids on disk.

The format is a folder with two Parquet tables.  ``codebook`` has the code
length of each token id.  ``blocks`` has a row for each run of whole documents
in ascending order of id, under ``part=<number>`` in the same order:

* ``start``: ids in the corpus before this block
* ``doc_ids``, ``n_tokens``: its documents and their numbers of ids
* ``stream``: the ids as a Huffman bit stream, high bits first
* ``groups``: bits taken by every 64 ids, the checkpoints for decoding

A block needs nothing but the codebook to be decoded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.llm import huffman
from gristmill.llm.storage import stored
from gristmill.llm.tokenizing import encoder, forget, tokenizer_definition
from gristmill.llm.words import text_blocks
from gristmill.session import run_folder
from gristmill.sources.tables import table_path

#: Bytes of text whose ids make a block.
BLOCK_BYTES = 1 << 19

_IDS = "part long, before long, doc_ids array<bigint>, n_tokens array<bigint>, ids binary"
_BLOCK = "part long, start long, doc_ids array<bigint>, n_tokens array<bigint>, stream binary, groups binary"
_DOCUMENT = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _batch(schema: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema)


def _lists(values: pa.Array) -> pa.Array:
    """One row that holds all the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values.cast(pa.int64()))


def _token_ids(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for rows, texts in text_blocks(batches, limit=BLOCK_BYTES):
            ids, counts = encoder(definition).encode(texts, end_id)
            yield _batch(["part", "before", "doc_ids", "n_tokens", "ids"], [part], [before],
                         _lists(rows.column("doc_id")), _lists(pa.array(counts)), pa.array([ids.tobytes()], pa.binary()))
            before += len(ids)
    return run


def _id_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget()
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            n = np.bincount(np.frombuffer(ids.as_buffer(), np.uint32), minlength=len(total))
            n[: len(total)] += total
            total = n
    seen = np.flatnonzero(total)
    yield _batch(["id", "n"], seen, total[seen])


def _blocks(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        book = huffman.codebook(lengths)
        for batch in batches:
            for k, ids in enumerate(batch.column("ids")):
                stream, groups = huffman.encode(np.frombuffer(ids.as_buffer(), np.uint32), book)
                row = batch.slice(k, 1)
                yield _batch(["part", "start", "doc_ids", "n_tokens", "stream", "groups"],
                             *(row.column(c) for c in ("part", "start", "doc_ids", "n_tokens")), [stream], [groups])
    return run


def _documents(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = huffman.codebook(lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                start, doc_ids, counts, stream, groups = (batch.column(c)[k] for c in ("start", "doc_ids", "n_tokens", "stream", "groups"))
                counts = counts.values.to_numpy()
                ends = np.cumsum(counts)
                ids = huffman.decode(stream.as_buffer(), groups.as_buffer(), int(ends[-1]), book).astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - counts, ends)]
                yield _batch(["doc_id", "start", "n_tokens", "ids_crc32"],
                             doc_ids.values, start.as_py() + ends - counts, counts, pa.array(sums, pa.int64()))
    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 2) -> None:
    """Encode every text, ``end_id`` after each, and write the ids to ``folder``.

    A NULL text counts as empty and gives the end id alone.  Rows with a NULL
    id come first; rows that repeat an id follow one another.  An empty table
    gives an empty folder of the same format.
    """
    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = stored(ordered.mapInArrow(_token_ids(tokenizer_definition(tokenizer_file), end_id), _IDS), "token-ids")
    # One count per id of the vocabulary, which bounds what the driver gets.
    counts = rows.select("ids").mapInArrow(_id_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    by_id = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    by_id[counts["id"]] = counts["n"]
    lengths = huffman.code_lengths(by_id, max(16, len(counts).bit_length() + 1))
    spark.createDataFrame(list(enumerate(lengths.tolist())), "id int, length int").coalesce(1).write.parquet(f"{folder}/codebook")
    # A row for each range of ids, as many as the sort had partitions.
    sizes = rows.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    (rows.join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("before"))
     .select("part", "start", "doc_ids", "n_tokens", "ids").mapInArrow(_blocks(lengths), _BLOCK)
     .write.partitionBy("part").option("compression", "none").parquet(f"{folder}/blocks"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder of token files: ``doc_id``, ``start``, ``n_tokens`` and a CRC-32 of the ids of each document."""
    book = spark.read.parquet(f"{folder}/codebook").toPandas().sort_values("id")
    blocks = spark.read.schema(_BLOCK).parquet(f"{folder}/blocks")
    return blocks.select("start", "doc_ids", "n_tokens", "stream", "groups").mapInArrow(
        _documents(book["length"].to_numpy(np.uint8)), _DOCUMENT)


def round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents' ids to a new folder and return what reading it gives."""
    folder = run_folder(docs.sparkSession, "token-files")
    write_tokens(docs, folder, tokenizer_file)
    return read_tokens(docs.sparkSession, folder)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document of the ``documents`` table in its token files."""
    return round_trip(spark.read.parquet(table_path(data_dir, "documents")))

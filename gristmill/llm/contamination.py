"""Test items that occur inside documents, by min-hash search over windows.

Items are parted by size, doubling from class to class.  For each class the
documents are read in windows that are only a little longer than its items, so
an item copied into a long document still makes up a good part of a window,
and the two are likely to agree in one of their min-hash values.  Each such
pair is then checked on the full sets of word shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.mixing import n_words
from gristmill.llm.words import shingles_of, text_blocks, texts_of, words_of
from gristmill.sources.tables import table_path

#: A window holding a whole item agrees with it in 4 of 10 values or more: of 40 values one is missed by all once in 700 million times.
VALUES = 40
#: Characters of items searched for in one pass; more items take more passes over the documents.
ITEM_CHARS = 32 << 20
_FILTER_BITS = 20


class _Class(NamedTuple):
    """Items of one size class and, for each of ``VALUES`` hashes, their sorted values."""

    size: int
    values: np.ndarray
    items: np.ndarray
    filters: np.ndarray


def _hashed(shingles: np.ndarray, k: int) -> np.ndarray:
    return ((shingles ^ np.uint64(k * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)


def _classes(sets: list[np.ndarray]) -> list[_Class]:
    sizes = np.array([max(4, 1 << (len(s) - 1).bit_length()) if len(s) else 0 for s in sets])
    found = []
    for size in np.unique(sizes[sizes > 0]):
        items = np.flatnonzero(sizes == size)
        values = np.array([[_hashed(sets[i], k).min() for i in items] for k in range(VALUES)])
        order = np.argsort(values, axis=1)
        filters = np.zeros((VALUES, 1 << _FILTER_BITS), bool)
        for k in range(VALUES):
            filters[k, values[k] >> (32 - _FILTER_BITS)] = True
        found.append(_Class(int(size), np.take_along_axis(values, order, 1), items[order], filters))
    return found


def _candidates(shingles: np.ndarray, text: np.ndarray, classes: list[_Class]) -> set[tuple[int, int]]:
    """Pairs of text and item that agree in a value somewhere.

    Windows run on over the ends of texts; a text counts for a window if any of it is inside.
    """
    pairs: set[tuple[int, int]] = set()
    if not len(shingles) or not classes:
        return pairs
    steps = {c.size // 4: c for c in classes}
    padded = np.concatenate([shingles, np.repeat(shingles[-1:], -len(shingles) % max(steps))])
    for k in range(VALUES):
        least, step = _hashed(padded, k), 1
        while steps and step <= max(steps):
            if step in steps:
                c = steps[step]
                window = np.concatenate([least, np.full(4, 0xFFFFFFFF, np.uint32)])
                window = np.minimum(np.minimum(window[:-4], window[1:-3]), np.minimum(window[2:-2], np.minimum(window[3:-1], window[4:])))
                for w in np.flatnonzero(c.filters[k][window >> np.uint32(32 - _FILTER_BITS)]):
                    a, b = np.searchsorted(c.values[k], window[w], "left"), np.searchsorted(c.values[k], window[w], "right")
                    if a < b:
                        lo, hi = text[min(w * step, len(text) - 1)], text[min((w + 5) * step, len(text)) - 1]
                        pairs.update((t, int(i)) for t in range(int(lo), int(hi) + 1) for i in c.items[k, a:b])
            least, step = np.minimum(least[::2], least[1::2]) if len(least) % 2 == 0 else least, step * 2
    return pairs


class _Searcher:
    """Finds the items of one pass in blocks of texts."""

    def __init__(self, items: list[str], words: int, containment: float):
        texts = texts_of(pa.array(items, pa.string()))
        hashes, bounds = shingles_of(words_of(texts), len(items), words)
        self.sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        # Items with fewer words than a shingle, by their number of words, are looked up whole.
        n_words = np.bincount(words_of(texts).text, minlength=len(items))
        self.short = {}
        for n in range(1, words):
            if len(which := np.flatnonzero(n_words == n)):
                whole = shingles_of(words_of(texts), len(items), n)
                found = whole[0][whole[1][which]]
                order = np.argsort(found, kind="stable")
                self.short[n] = found[order], which[order]
        self.classes = _classes([s if n >= words else s[:0] for s, n in zip(self.sets, n_words)])
        self.words, self.containment = words, containment

    def find(self, rows: pa.RecordBatch, texts) -> list[tuple[int, int, float]]:
        """(row, item, share of the item's shingles in the row's text), in order."""
        hashes, bounds = shingles_of(words_of(texts), rows.num_rows, self.words)
        text = np.repeat(np.arange(rows.num_rows), np.diff(bounds))
        found, own, at = self._find_short(texts, rows.num_rows), None, -1
        for t, i in sorted(_candidates(hashes, text, self.classes)):
            if t != at:
                own, at = np.unique(hashes[bounds[t] : bounds[t + 1]]), t
            share = np.isin(self.sets[i], own).mean()
            if share >= self.containment:
                found.append((t, i, float(share)))
        return sorted(found)

    def _find_short(self, texts, n_texts: int) -> list[tuple[int, int, float]]:
        pairs = set()
        for n, (items, which) in self.short.items():
            hashes, bounds = shingles_of(words_of(texts), n_texts, n)
            lo, hi = np.searchsorted(items, hashes, "left"), np.searchsorted(items, hashes, "right")
            for at in np.flatnonzero(lo < hi):
                t = int(np.searchsorted(bounds, at, "right")) - 1
                pairs.update((t, int(i)) for i in which[lo[at] : hi[at]])
        return [(t, i, 1.0) for t, i in pairs]


def _passes(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the items, as many at a time as a task can hold."""
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = chars // ITEM_CHARS + 1
    for k in range(n):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect()
        yield [r["item_id"] for r in rows], [r["text"] for r in rows]


def contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 5, containment: float = 0.8) -> DataFrame:
    """Documents that hold test items: ``doc_id, item_id, containment``.

    A pair is returned when at least ``containment`` of the item's different
    ``words``-word shingles are in the document.  Letters A-Z count as a-z.
    Items of fewer words are found where all their words follow one another; NULL
    and empty texts hold and match nothing.  Repeated rows give repeated pairs.
    """
    schema = f"doc_id long, item_id {benchmark.schema['item_id'].dataType.simpleString()}, containment double"
    kind = benchmark.sparkSession.createDataFrame([], benchmark.select("item_id").schema).toArrow().schema[0].type

    def search(ids: list, items: list[str]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = _Searcher(items, words, containment)
            for rows, texts in text_blocks(batches):
                found = searcher.find(rows, texts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array([t for t, _, _ in found], pa.int64())).cast(pa.int64()),
                     pa.array([ids[i] for _, i, _ in found], kind), pa.array([s for _, _, s in found], pa.float64())],
                    ["doc_id", "item_id", "containment"])
        return run

    out = None
    for ids, items in _passes(benchmark):
        part = docs.select("doc_id", "text").mapInArrow(search(ids, items), schema)
        out = part if out is None else out.union(part)
    return out


def without_items(docs: DataFrame, benchmark: DataFrame, words: int = 5, containment: float = 0.8, least_words: int = 5) -> DataFrame:
    """The rows of ``docs`` that hold no test item, by the rule of ``contaminated``.

    Items of fewer than ``least_words`` words are passed over: an answer such as
    "yes" is in too many documents to tell anything about them.
    """
    benchmark = benchmark.filter(n_words(F.col("text")) >= least_words)

    def clean(items: list[str]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = _Searcher(items, words, containment)
            for rows, texts in text_blocks(batches):
                stays = np.ones(rows.num_rows, bool)
                stays[[t for t, _, _ in searcher.find(rows, texts)]] = False
                yield rows.filter(pa.array(stays))
        return run

    for _, items in _passes(benchmark):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return contaminated(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark")))

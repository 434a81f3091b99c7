"""Near-duplicate documents by similarity sketches and exact comparison.

A document is the set of its word shingles.  A sketch has a fixed number of
coordinates; two sets agree in a coordinate with a probability equal to their
similarity.  Shingles are placed in the coordinates by a new hash in each
round, and the first to arrive stays.  Once every coordinate is taken the
sketch is done; the later half of the rounds serves one coordinate each, so no
coordinate stays empty however small the set.  Large sets need one round.

Documents that agree in a whole band of coordinates are candidates.  Candidates
that hang together form a family, and within a family all sets are compared in
full, in blocks of limited size.  In a large family, blocks of neighbouring set
sizes meet first; after that only those whose documents don't hang together yet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.components import connected_components
from gristmill.llm.storage import stored
from gristmill.llm.words import mixed, shingles_of, text_blocks, words_of
from gristmill.operators.order import with_positions
from gristmill.sources.tables import table_path

#: 40 bands of 6 coordinates: a pair of similarity 0.8 is missed once in 190,000 times, one of 0.85 once in 10 million.
BANDS, WIDTH = 40, 6
#: Documents of a family that meet in one task are at most twice this many.
BLOCK = 256

_SKETCH = "doc_id long, n_shingles long, set_digest binary, bands array<bigint>"
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(hashes: np.ndarray, text: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """Sketches of ``n_texts`` sets, ``size`` coordinates each; ``hashes`` belong to sets ``text`` (ascending)."""
    out = np.full((n_texts, size), _NONE)
    flat = out.reshape(-1)
    for turn in range(2 * size):
        x = mixed(hashes + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        place = (x % np.uint64(size)).astype(np.int64) if turn < size else turn - size
        # The round leads the value, so whoever came first stays.
        np.minimum.at(flat, text * size + place, np.uint64(turn << 54) | (x >> np.uint64(10)))
        left = np.unique(text)
        left = left[(out[left] == _NONE).any(axis=1)]
        if len(left) == 0:
            break
        unfinished = np.zeros(n_texts, bool)
        unfinished[left] = True
        stay = unfinished[text]
        hashes, text = hashes[stay], text[stay]
    return out


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            n = rows.num_rows
            hashes, bounds = shingles_of(words_of(texts), n, size)
            sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            counts = np.array([len(s) for s in sets])
            parts = sketch(np.concatenate(sets), np.repeat(np.arange(n), counts), n, BANDS * WIDTH).reshape(n, BANDS, WIDTH)
            bands = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(n, axis=0)
            for k in range(WIDTH):
                bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            ends = pa.array(np.arange(n + 1) * BANDS, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(ends, pa.array(bands.reshape(-1).view(np.int64)))],
                ["doc_id", "n_shingles", "set_digest", "bands"])
    return run


def _linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which hang together by similarity: (member, first member)."""
    n = np.array([len(s) for s in sets])
    values, where = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), n)
    shared = np.bincount(where, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    keep = shared[where]
    owner, where = owner[keep], column[where[keep]]
    order = np.argsort(where, kind="stable")
    owner, where = owner[order], where[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = max(1, (1 << 22) // len(sets))
    for lo in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(where, [lo, lo + step])
        has = np.zeros((len(sets), step), np.float32)
        has[owner[a:b], where[a:b] - lo] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    near = 100 * common >= percent * (n[:, None] + n[None, :] - common)
    links, free = [], np.ones(len(sets), bool)
    for first in range(len(sets)):
        if not free[first]:
            continue
        edge, free[first] = np.array([first]), False
        while len(edge):
            edge = np.flatnonzero(near[edge].any(axis=0) & free)
            free[edge] = False
            links += [(int(k), first) for k in edge]
    return links


def _compare(size: int, percent: int):
    """Rows sorted by ``tile`` in, links within each tile out."""
    def links(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        found = _linked(sets, percent) if len(ids) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([ids[k] for k, _ in found], pa.int64()),
                                           pa.array([ids[k] for _, k in found], pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, sets = None, [], []
        for rows, texts in text_blocks(batches):
            hashes, bounds = shingles_of(words_of(texts), rows.num_rows, size)
            for k, (t, i) in enumerate(zip(rows.column("tile").to_pylist(), rows.column("doc_id").to_pylist())):
                if t != tile:
                    if len(ids) > 1:
                        yield links(ids, sets)
                    tile, ids, sets = t, [], []
                ids.append(i)
                sets.append(np.unique(hashes[bounds[k] : bounds[k + 1]]))
        if len(ids) > 1:
            yield links(ids, sets)
    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets are alike.

    Two documents are linked when their sets of ``size``-word shingles have at
    least ``percent`` per cent of their union in common.  Returns one row per
    row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id that links lead to) and ``kept`` (true for that document).

    Letters A-Z count as a-z.  A text with fewer words is one shingle.  NULL,
    empty and blank texts have none, and stand alone.  Rows that repeat an id
    with other texts are judged by their own text.  Rows without an id
    are kept and have no component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(_sketches(size), _SKETCH), "sketches")

    # Equal sets share one representative, so copies never meet each other below.
    sets = stored(sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_digest")
                  .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.min_by("bands", "doc_id").alias("bands")),
                  "shingle-sets")

    bands = sets.select("id", F.explode("bands").alias("band"))
    shared = stored(bands.groupBy("band").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n"))
                    .filter("n > 1").select("band", "b"), "shared-bands")
    families = connected_components(bands.join(shared, "band").select(F.col("id").alias("a"), "b"))
    members = families.withColumnRenamed("component_id", "family").join(sets.groupBy("id").agg(F.max("n").alias("n")), "id")
    pairs = _family_links(docs, members, size, percent)

    groups = connected_components(pairs)
    of_set = sets.select("set_digest", "id").join(groups, "id", "left").select(
        "set_digest", F.coalesce("component_id", "id").alias("component_id"))
    of_set = stored(of_set, "set-groups")  # a plain input, so Spark can split a digest that many share
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return (sketches.join(of_set, "set_digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _family_links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join all ``members`` (``id, family, n``) of a family which hang together by similarity."""
    # Most documents have no family; without them, texts move in full only once.
    texts = stored(docs.join(members.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), "family-texts")

    def compared(tiles: DataFrame) -> DataFrame:
        return stored(texts.join(tiles.withColumnRenamed("id", "doc_id"), "doc_id")
                      .repartition("tile").sortWithinPartitions("tile")
                      .select("tile", "doc_id", "text").mapInArrow(_compare(size, percent), "a long, b long"), "family-links")

    placed = _in_blocks(members.withColumn("part", F.lit(0)), ["n", "id"])
    links = compared(_tiles(placed, "other <= block + 1", percent))
    large = placed.filter("block > 1").select("family").distinct()
    if large.isEmpty():
        return links
    # What hangs together already comes together, and doesn't meet again.
    known = stored(connected_components(links), "known-groups")
    rest = placed.drop("part", "block").join(large, "family").join(known, "id", "left")
    rest = rest.select("id", "family", "n", F.coalesce("component_id", "id").alias("part"))
    apart = "NOT (first_part = last_part AND first_part = other_first_part AND first_part = other_last_part)"
    return links.union(compared(_tiles(_in_blocks(rest, ["part", "n", "id"]), apart, percent)))


def _in_blocks(members: DataFrame, order: list[str]) -> DataFrame:
    """Number the blocks of each family's members in the given order."""
    placed = with_positions(members, [F.col(c).asc() for c in order], "at", group=["family"])
    return stored(placed.select("id", "family", "n", "part", F.floor(F.col("at") / BLOCK).alias("block")), "family-blocks")


def _tiles(placed: DataFrame, meet: str, percent: int) -> DataFrame:
    """Which members meet in which task: ``id``, ``tile``.

    Each two blocks of a family (or a block and itself) that hold sizes within
    the threshold and fulfil ``meet`` make a tile.  Most families are one block.
    """
    blocks = placed.groupBy("family", "block").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.min("part").alias("first_part"), F.max("part").alias("last_part"))
    others = blocks.select("family", F.col("block").alias("other"), *[
        F.col(c).alias(f"other_{c}") for c in ("least", "most", "first_part", "last_part")])
    met = (blocks.join(others, "family").filter("block <= other").filter(meet)
           .filter(f"100 * most >= {percent} * other_least AND 100 * other_most >= {percent} * least")
           .select("family", "block", "other", F.xxhash64("family", "block", "other").alias("tile")))
    sides = met.select("family", "block", "tile").union(met.filter("block < other").select("family", "other", "tile"))
    return placed.join(sides, ["family", "block"]).select("id", "tile")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, by four-word shingles and a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), size=4)


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near-duplicates.

    Rows that repeat an id are one document, and stay or go together.
    """
    spare = near_duplicates(docs, size, percent).filter("NOT kept").select("doc_id").distinct()
    return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)

"""Mixing sources to target weights by systematic sampling.

Every source gets a share of the words of the mix.  A document's expected
number of copies is its source's target over the source's size.  Within the
source, the expected copies are summed document by document, one random offset
is added, and a document is taken once for each whole number that its stretch
of the sum crosses.  Documents are summed in order of size, so neighbours on
the line are alike, and the words taken from a source miss its target by no
more than about one longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.llm.storage import stored
from gristmill.operators.joins import join_null_safe
from gristmill.operators.order import with_positions
from gristmill.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Number of words in a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, ceiling: float) -> DataFrame:
    """Words to take from each source: one row per source with its ``target``.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in
    code-point order, NULL last, take the ``weights`` in turn.  Together they
    get ``share`` times all words; none gets more than ``ceiling`` times its
    own, and what it can't take goes to the others by weight.  That is a common
    level L with target = min(ceiling * size, L * weight).
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(turn) - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = sizes.select("source", "source_size", weight.alias("_weight"),
                          (F.col("source_size") * float(ceiling)).alias("_most"))
    # Sources fill up in order of most / weight.  With all before this one full,
    # the others would stand at this level; the true level is the highest of them.
    order = [F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) * float(share)
             - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("_weight").over(onward)
    return (ranked.withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(everything))
            .select("source", "source_size", F.least("_most", F.col("_level") * F.col("_weight")).alias("target")))


def sampling_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                  ceiling: float = 2.0, seed: int = 17) -> DataFrame:
    """Copies of each document that the mix takes.

    Returns ``doc_id, source, size, source_size, target, copies``, one row per
    document.  Rows that repeat an id within a source count as one document of
    their joint size, so they are taken or left together; NULL ids and sources
    count as values.  A document without words can be taken but adds nothing.
    Reruns take the same copies: the offset of a source follows from ``seed``
    and its name.
    """
    sized = docs.groupBy("source", "doc_id").agg(F.sum(n_words(F.col("text"))).alias("size"))
    placed = with_positions(sized, [F.col("size").asc(), F.col("doc_id").asc()], "_at", group=["source"])
    # The sizes are needed twice and rest on a shuffle; keep them in the shared folder.
    placed = stored(placed, "sized-documents")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, ceiling)
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    # 4096 steps: the offset is exact in binary, so a rate of 2 gives 2 copies each time.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(4096)) / 4096.0
    whole = lambda at: F.floor(at * F.col("_rate") + F.col("_offset"))
    copies = F.least(whole(F.col("_at") + 1) - whole(F.col("_at")), F.ceil("_rate"))
    return (join_null_safe(placed, targets, ["source"])
            .withColumns({"_rate": rate, "_offset": offset})
            .select("doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies")))


def mix(docs: DataFrame, **how) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the plan takes it, with its own columns."""
    plan = sampling_plan(docs, **how).filter("copies > 0").select("source", "doc_id", F.col("copies").cast("int").alias("copies"))
    rows = docs.select("source", "doc_id", F.struct(*docs.columns).alias("row"))
    return join_null_safe(rows, plan, ["source", "doc_id"]).select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document of the ``documents`` table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    plan = sampling_plan(docs)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "source", "copies")

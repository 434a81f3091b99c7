"""How the filters of a corpus overlap, in every order they could be applied.

Which filter removes a document depends on the filters before it.  Documents
are counted once by the set of filters that they fail; from these counts
follows what each of the coalitions of filters removes together, and from that
every step of every order.

What a filter removes on average over all orders is its Shapley value in the
game whose players are the filters and whose worth is the number of documents
removed.  It comes from the game's potential: the potential of a coalition is
its worth plus the potentials of the coalitions with one filter less, divided
by its size.  A filter's value is the potential of all filters minus that of
all others.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.llm.digest_index import text_digest
from gristmill.llm.mixing import WORD
from gristmill.sources.tables import table_path


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: too short, repetitive, shouting, with odd marks."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Documents by part and failed filters: ``part, fails, n, good, toxic``.

    Bit ``k`` of ``fails`` stands for filter ``k``.  The bit after the last is
    for copies: documents whose text a document with a smaller id has, too.
    ``filters`` are conditions on the column ``text``, whose NULLs are read as
    empty.  A part is a ``lang``, NULL counting as ''.  Documents without a
    label are neither good nor toxic; of several labels the larger counts.
    A row without an id is a copy if any row with an id has its text.
    """
    bits = [F.when(failed, F.lit(1 << k)).otherwise(F.lit(0)) for k, failed in enumerate(filters.values())]
    judged = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
                          F.coalesce("text", F.lit("")).alias("text"))
              .select("doc_id", "part", text_digest(F.col("text")).alias("digest"), sum(bits, F.lit(0)).alias("fails"))
              .repartition("doc_id").groupBy("doc_id", "part", "digest", "fails").agg(F.count(F.lit(1)).alias("n")))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Copies of a text collapse to a few rows before they meet, however many there are.
    alike = judged.groupBy("digest", "part", "fails", "good", "toxic").agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"))
    original = F.min("first").over(Window.partitionBy("digest"))
    firsts = F.when(original.isNull(), F.col("n")).when(F.col("first") == original, F.col("n_first")).otherwise(F.lit(0))
    split = F.inline(F.array(F.struct("fails", F.col("firsts").alias("n")),
                             F.struct((F.col("fails") + (1 << len(bits))).alias("fails"), (F.col("n") - F.col("firsts")).alias("n"))))
    return (alike.withColumn("firsts", firsts).select("part", "good", "toxic", split)
            .groupBy("part", "fails").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                          F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def _potentials(worth: Column, n_filters: int) -> Column:
    """The potential of each coalition times the factorial of its size, which keeps all numbers whole."""
    players = F.array(*[F.lit(1 << k) for k in range(n_filters)])
    scale = F.array(*[F.lit(factorial(max(0, k - 1))).cast("long") for k in range(n_filters + 1)])

    def of(known: Column, coalition: Column) -> Column:
        members = F.filter(players, lambda p: coalition.bitwiseAND(p) > 0)
        smaller = F.aggregate(members, F.lit(0).cast("long"), lambda total, p: total + F.get(known, coalition - p))
        return F.get(scale, F.size(members)) * F.get(worth, coalition) + smaller

    # A coalition's number is larger than those of all its parts, so these are known when it comes.
    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << n_filters) - 1)), F.array(F.lit(0).cast("long")),
                       lambda known, coalition: F.concat(known, F.array(of(known, coalition))))


def filter_steps(counts: DataFrame, names: str) -> DataFrame:
    """Every step of every order of the filters, for each part of ``failure_counts``.

    ``names`` has one letter per filter.  Returns ``part, filter_order, step``
    and the documents ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter but removed before), failing its filter only
    (``unique_fails``), good and toxic ones it removes (``good_lost``,
    ``toxic_lost``), and ``shapley``, what its filter removes in all orders
    together.
    """
    everyone = (1 << len(names)) - 1
    reached = lambda n: F.array(*[F.sum(F.when(F.col("fails").bitwiseAND(F.lit(s)) != 0, F.col(n)).otherwise(0)) for s in range(everyone + 1)])
    parts = counts.groupBy("part").agg(F.sum("n").alias("total"), *[reached(c).alias(f"{c}_out") for c in ("n", "good", "toxic")])
    parts = parts.withColumn("potential", _potentials(F.col("n_out"), len(names)))

    bit = F.create_map(*[F.lit(x) for k, name in enumerate(names) for x in (name, 1 << k)])
    orders = F.explode(F.array(*[F.lit("".join(order)) for order in permutations(names)]))
    steps = (parts.withColumn("filter_order", orders)
             .withColumn("bits", F.transform(F.split("filter_order", ""), lambda name: F.element_at(bit, name)))
             .select("*", F.posexplode("bits").alias("at", "own"))
             .withColumn("before", F.aggregate(F.slice("bits", F.lit(1), F.col("at")), F.lit(0), lambda total, b: total + b)))
    out = lambda c, coalition: F.get(F.col(f"{c}_out"), coalition)
    own, before = F.col("own"), F.col("before")
    gained = lambda c: out(c, before + own) - out(c, before)
    others = F.lit(everyone) - own
    return steps.select(
        "part", "filter_order", (F.col("at") + 1).alias("step"),
        (F.col("total") - out("n", before + own)).alias("kept"),
        gained("n").alias("removed"),
        (out("n", own) - gained("n")).alias("redundant"),
        (out("n", F.lit(everyone)) - out("n", others)).alias("unique_fails"),
        gained("good").alias("good_lost"), gained("toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(everyone)) - len(names) * F.get("potential", others)).alias("shapley"))


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of four text filters and the removal of copies (E) on the ``documents`` table."""
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    return filter_steps(failure_counts(docs, labels, text_filters(F.col("text"))), "ABCDE")

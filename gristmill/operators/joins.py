"""Join patterns.

Join strategy is left to Spark: a side whose size is known to be small is
broadcast by the optimizer's size check (and again at run time by adaptive
execution), and everything else is a shuffled join with skew splitting.
Explicit broadcasts are used only for literal lookup tables of fixed size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_chain(df: DataFrame, steps: Sequence[tuple[DataFrame, str | Sequence[str]]], how: str = "inner") -> DataFrame:
    """Successive equi-joins: each step is ``(table, key columns)``."""
    out = df
    for other, on in steps:
        out = out.join(other, on if isinstance(on, str) else list(on), how)
    return out


def join_bridge(left: DataFrame, bridge: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Many-to-many through a link table holding both keys."""
    return left.join(bridge, left_key).join(right, right_key)


def join_fanout(left: DataFrame, right: DataFrame, key: str, measures: Sequence[str] = (), by: str | None = None) -> DataFrame:
    """Join where the key repeats on both sides, so rows multiply.

    With ``measures`` the result is their sums over the joined rows for each
    value of ``by``, a column of ``right`` (or of the key itself).  Both sides
    are reduced to a row per key first, so no pair of their rows is ever made.
    """
    if not measures:
        return left.join(right, key)
    by = by or key
    totals = left.groupBy(key).agg(*[F.sum(m).alias(m) for m in measures])
    times = right.groupBy(*dict.fromkeys([key, by])).agg(F.count(F.lit(1)).alias("_n"))
    return times.join(totals, key).groupBy(by).agg(*[F.sum(F.col(m) * F.col("_n")).alias(m) for m in measures])


def join_left(parent: DataFrame, child: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep parents without children (their child columns are NULL)."""
    return parent.join(child, key, "left")


def join_children(parent: DataFrame, key: str, inner: Sequence[str] = (), outer: Sequence[str] = ()) -> DataFrame:
    """Cross product of a document's child arrays without a shuffle: ``inner``
    arrays explode (documents with an empty one drop out), ``outer`` arrays
    explode keeping one NULL row when empty."""
    out = parent
    for a in inner:
        out = out.withColumn(a, F.explode(a))
    for a in outer:
        out = out.withColumn(a, F.explode_outer(a))
    return out


def join_aligned(frames: Sequence[DataFrame], key: str | Sequence[str], how: str = "full") -> DataFrame:
    """Put separately computed columns side by side on an explicit key."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, key, how)
    return out


def join_semi(df: DataFrame, others: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Nested ``IN`` subqueries as chained left-semi joins."""
    out = df
    for other, key in others:
        out = out.join(other.select(key), key, "left_semi")
    return out


def below_average(df: DataFrame, col: str, population: DataFrame | None = None, digits: int = 2) -> DataFrame:
    """Rows whose ``col`` is below the population mean rounded half-up to ``digits``."""
    pop = population if population is not None else df
    mean = pop.select(F.round(F.avg(col), digits)).scalar()
    return df.filter(F.col(col) < mean)


def join_lookup(df: DataFrame, key: str, mapping: Mapping, name: str | None = None) -> DataFrame:
    """Label codes from a literal dictionary; unknown codes stay as they are.

    The dictionary becomes a small literal table (its size is the mapping's),
    broadcast to a left join.
    """
    spark = df.sparkSession
    name = name or key
    dim = spark.createDataFrame([(str(k), str(v)) for k, v in mapping.items()], "_k string, _label string")
    joined = df.join(F.broadcast(dim), F.col(key).cast("string") == F.col("_k"), "left")
    return joined.withColumn(name, F.coalesce(F.col("_label"), F.col(key).cast("string"))).drop("_k", "_label")


def complete_keys(dim: DataFrame, totals: DataFrame, key: str, fill: Mapping[str, object] | None = None) -> DataFrame:
    """Every key of ``dim`` with its totals; keys without facts get zero."""
    out = dim.select(key).distinct().join(totals, key, "left")
    cols = fill or {c: 0 for c in totals.columns if c != key}
    return out.fillna(dict(cols))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key
    (taken from ``left``; for outer joins the non-NULL side's value)."""
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    fixed = {k: F.coalesce(left[k], F.col(f"_r_{k}")) for k in keys} if how != "inner" else {}
    out = joined.withColumns(fixed) if fixed else joined
    return out.drop(*[f"_r_{k}" for k in keys])

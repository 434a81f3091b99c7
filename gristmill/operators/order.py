"""Sorting, top-k, positional slices and whole-table buckets.

Whole-table positions never use an unpartitioned window (which would move
every row into one task).  Rows are range-partitioned on the sort key, sorted
within partitions, numbered locally, and shifted by the row counts of the
partitions before them -- a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristmill.operators.joins import join_null_safe

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition record number in the low 33 bits


def sort_rows(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort by one or more keys (use ``F.col(c).desc_nulls_last()`` and so on)."""
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must be total), with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k and a final merge of
    at most ``k`` rows per partition; the rank is numbered over those ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group, with a 1-based rank within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def edge_rows(df: DataFrame, cols: Sequence[str], n: int, end: str = "first", ascending: bool = True) -> DataFrame:
    """First or last ``n`` rows in the order of ``cols`` (ascending by default),
    returned in that order; NULLs sort first when ascending, as in Spark."""
    def direction(flip: bool) -> list[Column]:
        asc = ascending != flip
        return [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c in cols]

    if end == "first":
        return df.orderBy(*direction(False)).limit(n)
    if end == "last":
        return df.orderBy(*direction(True)).limit(n).orderBy(*direction(False))
    raise ValueError(f"end must be 'first' or 'last', not {end!r}")


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                   group: Sequence[str] = ()) -> DataFrame:
    """Add the zero-based position of each row in a total ``order``, counted
    within each ``group`` when group columns are given.

    Rows are range-partitioned on ``(group, order)``, sorted within each
    partition and tagged with a partition-local sequence number; a small table
    of row counts and first sequence numbers per (partition, group) then gives
    each row's offset, so the data itself is shuffled only once.  A group
    larger than one partition simply spans several.  The tagged rows are
    checkpointed to the shared checkpoint folder so the layout the offsets
    refer to stays fixed if a task is retried.
    """
    group = list(group)
    full = [F.col(g).asc() for g in group] + list(order)
    ranged = df.repartitionByRange(*full).sortWithinPartitions(*full)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).checkpoint(eager=True)
    counts = tagged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if not group:
        # One row per partition: a bounded table, safe to broadcast.
        offsets = F.broadcast(offsets)
    placed = join_null_safe(tagged, offsets, ["_part", *group])
    position = F.col("_offset") + F.col("_mid") - F.col("_first")
    return placed.withColumn(name, position.cast("long")).drop("_mid", "_part", "_first", "_offset")


def ntile_of_position(position: Column, n_rows: Column, buckets: int) -> Column:
    """``NTILE(buckets)`` from a zero-based position among ``n_rows`` rows.

    Bucket sizes differ by at most one and the larger buckets come first:
    with ``q = n div k`` and ``r = n mod k``, position ``i`` is in bucket
    ``i div (q+1) + 1`` when ``i < r(q+1)``, else ``r + (i - r(q+1)) div q + 1``.
    """
    k = F.lit(buckets).cast("long")
    q = F.floor(n_rows / k).cast("long")
    r = F.pmod(n_rows, k)
    big = r * (q + 1)
    return (
        F.when(position < big, F.floor(position / (q + 1)) + 1)
        .otherwise(r + F.floor((position - big) / q) + 1)
        .cast("int")
    )


def percentile_bucket(df: DataFrame, order: Sequence[Column], buckets: int = 100, name: str = "percentile") -> DataFrame:
    """Whole-table ``NTILE`` over a total order, computed without a single-task window."""
    placed = with_positions(df, order, "_pos")
    n_rows = F.lit(df.count()).cast("long")
    return placed.withColumn(name, ntile_of_position(F.col("_pos"), n_rows, buckets)).drop("_pos")


def slice_rows(df: DataFrame, order: Sequence[Column], start: int = 0, stop: int | None = None, step: int = 1,
               name: str = "position") -> DataFrame:
    """Rows whose zero-based position in ``order`` is in ``range(start, stop, step)``."""
    placed = with_positions(df, order, name)
    cond = (F.col(name) >= start) & (F.pmod(F.col(name) - F.lit(start), F.lit(step)) == 0)
    if stop is not None:
        cond = cond & (F.col(name) < stop)
    return placed.filter(cond)


def top_k_resorted(df: DataFrame, by: Sequence[Column], k: int, then: Sequence[Column | str]) -> DataFrame:
    """The first ``k`` rows by ``by``, shown in another order (for example by date)."""
    return top_k(df, by, k).orderBy(*then)

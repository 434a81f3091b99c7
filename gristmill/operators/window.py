"""Window-style operators: shares of a total and gap filling along series.

Series work is partitioned by series *and* time block, so one very long
series is spread over many tasks; only a small per-block summary (row count
and first/last known value) is combined along each series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristmill.functions.numbers import percent_half_up


def percent_of_total(df: DataFrame, col: str, name: str = "percent", digits: int = 2) -> DataFrame:
    """Each row's share of the column total as a half-up rounded percentage.

    For summaries with a bounded number of rows (categories, bands): the
    total is a window sum over the whole summary.
    """
    total = F.sum(col).over(Window.partitionBy())
    return df.withColumn(name, percent_half_up(F.col(col), total, digits))


def top_k_share(df: DataFrame, col: str, name: str = "share_percent") -> DataFrame:
    """Each row's percentage of the total over ``df`` (typically a top-k result)."""
    return df.withColumn(name, F.lit(100.0) * F.col(col) / F.sum(col).over(Window.partitionBy()))


def interpolate(
    df: DataFrame, series: str, order: str, value: str, name: str, block: Column | None = None, trailing: str = "null"
) -> DataFrame:
    """Linear gap fill of ``value`` by row position within each series.

    A NULL between two known values gets the value on the straight line
    between them (by row position); leading NULL runs stay NULL, and trailing
    runs stay NULL unless ``trailing="carry"`` carries the last value forward.

    Rows are grouped into ``(series, block)`` partitions (by default the
    calendar month of ``order``).  Each block finds its own nearest known
    values; a per-block summary supplies row offsets and the known values of
    neighbouring blocks for gaps that cross block edges.
    """
    block = block if block is not None else F.date_trunc("month", F.col(order))
    base = df.withColumn("_blk", block)
    known = F.when(F.col(value).isNotNull(), F.struct(F.col("_lp").alias("p"), F.col(value).alias("v")))
    asc = Window.partitionBy(series, "_blk").orderBy(F.col(order).asc())
    desc = Window.partitionBy(series, "_blk").orderBy(F.col(order).desc())
    upto = Window.unboundedPreceding
    local = base.withColumn("_lp", F.row_number().over(asc).cast("long"))
    local = local.withColumn("_prev", F.last(known, ignorenulls=True).over(asc.rowsBetween(upto, 0)))
    local = local.withColumn("_next", F.last(known, ignorenulls=True).over(desc.rowsBetween(upto, 0)))

    summary = local.groupBy(series, "_blk").agg(
        F.count(F.lit(1)).alias("_n"), F.max(known).alias("_last"), F.min(known).alias("_first"))
    # One row per block: the series-long windows below run over block summaries only.
    wb = Window.partitionBy(series).orderBy("_blk")
    summary = summary.withColumn("_off", F.coalesce(F.sum("_n").over(wb.rowsBetween(upto, -1)), F.lit(0)).cast("long"))
    def shift(s: Column) -> Column:
        return F.when(s.isNotNull(), F.struct((F.col("_off") + s.getField("p")).alias("p"), s.getField("v").alias("v")))

    summary = summary.withColumn("_last_g", shift(F.col("_last"))).withColumn("_first_g", shift(F.col("_first")))
    summary = summary.withColumn("_carry_prev", F.last("_last_g", ignorenulls=True).over(wb.rowsBetween(upto, -1)))
    summary = summary.withColumn("_carry_next", F.first("_first_g", ignorenulls=True).over(wb.rowsBetween(1, Window.unboundedFollowing)))
    summary = summary.select(series, "_blk", "_off", "_carry_prev", "_carry_next")

    joined = local.join(summary, [series, "_blk"])
    pos = F.col("_off") + F.col("_lp")
    prev = F.coalesce(shift(F.col("_prev")), F.col("_carry_prev"))
    nxt = F.coalesce(shift(F.col("_next")), F.col("_carry_next"))
    pp, pv, np_, nv = prev.getField("p"), prev.getField("v"), nxt.getField("p"), nxt.getField("v")
    line = pv + (nv - pv) * (pos - pp) / (np_ - pp)
    filled = F.when(F.col(value).isNotNull(), F.col(value)).when(prev.isNotNull() & nxt.isNotNull(), line)
    if trailing == "carry":
        filled = F.coalesce(filled, pv)
    keep = [c for c in df.columns]
    return joined.select(*keep, filled.alias(name))

"""Distributions: histograms, box figures, kernel densities, grids and correlations.

Chart inputs are computed as small tables of counts; only bin edges or
per-group bounds travel between stages, never the values themselves.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristmill.operators.features import fit_row
from gristmill.operators.joins import join_null_safe


def bin_index(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of ``value`` on ``[lo, hi]``; the last bin is closed.

    A zero range is widened by 0.5 each way.  NULL values have no bin, and the
    clamp is applied after the NULL test so NULL never becomes an edge bin.
    """
    lo2, hi2 = widened(lo, hi)
    width = (hi2 - lo2) / F.lit(bins)
    raw = F.floor((value - lo2) / width).cast("int") + 1
    return F.when(value.isNotNull(), F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))


def widened(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Bounds, widened by 0.5 each way when they are equal."""
    same = lo == hi
    return (F.when(same, lo - F.lit(0.5)).otherwise(lo), F.when(same, hi + F.lit(0.5)).otherwise(hi))


def grouped_histogram(
    df: DataFrame, col: str, keys: Sequence[str], bins: int, shared: bool = False, count_name: str = "n"
) -> DataFrame:
    """Equal-width histogram per group, zero-filled, with edges from each group's
    own range (or one range shared by all groups).

    Bounds are one small aggregate; each group's bin rows are generated with
    ``sequence`` and left-joined to the counts, so no cross join is needed.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    if shared or not keys:
        b = fit_row(values, {"lo": F.min("_v"), "hi": F.max("_v")})
        lo, hi = b["lo"], b["hi"]
        groups = values.select(*keys).distinct() if keys else values.limit(1).select()
        bounds = groups.select(*keys, lo.alias("_lo"), hi.alias("_hi"))
        binned = values.withColumn("bin", bin_index(F.col("_v"), lo, hi, bins))
    else:
        bounds = values.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
        binned = join_null_safe(values, bounds, keys).withColumn("bin", bin_index(F.col("_v"), F.col("_lo"), F.col("_hi"), bins))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias(count_name))
    lo2, hi2 = widened(F.col("_lo"), F.col("_hi"))
    width = (hi2 - lo2) / F.lit(bins)
    frame = bounds.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), lo2.alias("_l"), width.alias("_w"))
    frame = frame.select(
        *keys, F.col("bin").cast("int").alias("bin"),
        (F.col("_l") + (F.col("bin") - 1) * F.col("_w")).alias("lo"),
        (F.col("_l") + F.col("bin") * F.col("_w")).alias("hi"),
    )
    return join_null_safe(frame, counts, [*keys, "bin"], "left").select(
        *keys, "bin", "lo", "hi", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)
    )


def histogram(df: DataFrame, col: str, bins: int, count_name: str = "n") -> DataFrame:
    """Equal-width histogram from the minimum to the maximum, zero-filled;
    empty input gives no rows."""
    return grouped_histogram(df, col, [], bins, shared=True, count_name=count_name)


def box_stats(df: DataFrame, col: str, segments: dict[str, Column], method: str = "rank") -> DataFrame:
    """Box-plot figures per named segment: quartiles, whiskers at the furthest
    values within 1.5 IQR of the box, and the outlier count.

    Quartiles are exact (see :func:`gristmill.operators.aggregate.describe`
    for ``method``).
    """
    from gristmill.operators.aggregate import rank_quantiles

    seg = F.explode(F.array(*[F.when(p, F.lit(name)) for name, p in segments.items()]))
    v = F.col(col).cast("double")
    tagged = df.select(seg.alias("segment"), v.alias("_v")).filter(F.col("segment").isNotNull() & F.col("_v").isNotNull())
    if method == "map":
        quart = tagged.groupBy("segment").agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile("_v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        ).select("segment", "n", F.get("_q", 0).alias("q1"), F.get("_q", 1).alias("median"), F.get("_q", 2).alias("q3"))
    else:
        counts = tagged.groupBy("segment").agg(F.count(F.lit(1)).alias("n"))
        q = rank_quantiles(tagged, ["_v"], [0.25, 0.5, 0.75], ["segment"]).select(
            "segment", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
        quart = counts.join(q, "segment")
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    fence_lo = F.col("q1") - F.lit(1.5) * F.col("iqr")
    fence_hi = F.col("q3") + F.lit(1.5) * F.col("iqr")
    # One row per named segment (a fixed, small count), so the fences are broadcast
    # back to the values; the "all" segment, which holds every row, is never shuffled to one task.
    fences = F.broadcast(quart.select("segment", fence_lo.alias("_flo"), fence_hi.alias("_fhi")))
    whisk = tagged.join(fences, "segment").groupBy("segment").agg(
        F.min(F.when(F.col("_v") >= F.col("_flo"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_fhi"), F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < F.col("_flo")) | (F.col("_v") > F.col("_fhi"))).alias("outliers"),
    )
    names = df.sparkSession.createDataFrame([(n,) for n in segments], "segment string")
    out = names.join(quart, "segment", "left").join(whisk, "segment", "left")
    return out.select(
        "segment", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "q1", "median", "q3", "iqr",
        "lower_whisker", "upper_whisker",
        F.when(F.col("n") > 0, F.coalesce("outliers", F.lit(0))).cast("long").alias("outliers"),
    )


def density_curve(df: DataFrame, col: str, key: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density per group on a shared grid of ``points`` values.

    Bandwidth ``h = s * n^(-1/5)`` (sample deviation ``s``).  Values are first
    reduced to (group, value, count), so the work is distinct values times grid
    points per group; groups with fewer than two values or ``s = 0`` are left out.
    """
    values = df.select(F.col(key), F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    b = fit_row(values, {"lo": F.min("_v"), "hi": F.max("_v")})
    lo, hi = b["lo"], b["hi"]
    counts = values.groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_c"))
    stats = values.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_s"))
    stats = stats.filter((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    )
    step = F.when(F.lit(points) > 1, (hi - lo) / F.lit(points - 1)).otherwise(F.lit(0.0))
    grid = stats.select(key, "_n", "_h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    grid = grid.withColumn("x", lo + F.col("j") * step)
    # Per group: grid points x distinct values (bounded by points * distinct values).
    joined = join_null_safe(grid, counts, [key])
    u = (F.col("x") - F.col("_v")) / F.col("_h")
    kernel = F.col("_c") * F.exp(-(u * u) / 2) / F.lit(math.sqrt(2 * math.pi))
    dens = joined.groupBy(key, "j", "x", "_n", "_h").agg(F.sum(kernel).alias("_k"))
    return dens.select(key, F.col("j").cast("int").alias("j"), "x", (F.col("_k") / (F.col("_n") * F.col("_h"))).alias("density"))


def scatter_grid(df: DataFrame, x: str, y: str, x_step: float, y_step: float) -> DataFrame:
    """Joint distribution of two columns as counts on a fixed grid of cells."""
    xc = F.floor(F.col(x) / F.lit(x_step)).cast("long")
    yc = F.floor(F.col(y) / F.lit(y_step)).cast("long")
    cells = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(xc.alias("x_cell"), yc.alias("y_cell"))
    return cells.agg(F.count(F.lit(1)).alias("n")).withColumn("x_lo", F.col("x_cell") * F.lit(x_step)).withColumn(
        "y_lo", F.col("y_cell") * F.lit(y_step)
    )


def pearson(a: Column, b: Column) -> Column:
    """Pearson r over rows where both are present; NULL for fewer than two
    rows or a zero-variance side (never an error)."""
    sxx, syy = F.regr_sxx(b, a), F.regr_syy(b, a)
    r = F.try_divide(F.regr_sxy(b, a), F.sqrt(sxx * syy))
    return F.when((F.regr_count(b, a) >= 2) & (sxx > 0) & (syy > 0), r)


def correlation_matrix(df: DataFrame, cols: Sequence[str], include_self: bool = True) -> DataFrame:
    """Pearson r and pair count for every ordered pair, from one aggregation pass.

    Each row is expanded into one ``(pair, x, y)`` entry per unordered pair
    inside the scan stage and aggregated by pair (partial aggregation keeps
    the shuffle at one small state per pair and task); results are mirrored
    so r(a, b) and r(b, a) are the same value.
    """
    cols = list(cols)
    pairs = list(itertools.combinations_with_replacement(range(len(cols)), 2))
    entries = F.explode(F.array(*[
        F.struct(F.lit(k).alias("p"), F.col(cols[i]).cast("double").alias("x"), F.col(cols[j]).cast("double").alias("y"))
        for k, (i, j) in enumerate(pairs)
    ])).alias("_e")
    long = df.select(entries).select("_e.*")
    stats = long.groupBy("p").agg(F.regr_count("y", "x").alias("n"), pearson(F.col("x"), F.col("y")).alias("r"))
    names = df.sparkSession.createDataFrame(
        [(k, cols[i], cols[j]) for k, (i, j) in enumerate(pairs)]
        + [(k, cols[j], cols[i]) for k, (i, j) in enumerate(pairs) if i != j],
        "p int, a string, b string",
    )
    # The pair-name table has one or two rows per column pair: a bounded literal.
    out = F.broadcast(names).join(stats, "p").select("a", "b", F.col("n").cast("long").alias("n"), "r")
    if not include_self:
        out = out.filter(F.col("a") != F.col("b"))
    return out


def strength_band(r: Column) -> Column:
    """Strength label of a correlation by its absolute value (lower bounds included)."""
    a = F.abs(r)
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(a >= 0.9, F.lit("very strong"))
        .when(a >= 0.7, F.lit("strong"))
        .when(a >= 0.5, F.lit("moderate"))
        .when(a >= 0.3, F.lit("weak"))
        .otherwise(F.lit("negligible"))
    )

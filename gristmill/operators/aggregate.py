"""Grouped counts, summaries and statistics.

Every summary is one ``agg`` so a table is scanned once however many figures
are asked for, and every aggregate used here combines map-side (partial then
final aggregation), so a hot group does not concentrate raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristmill.functions.numbers import percent_half_up


def summarize(df: DataFrame, col: str) -> DataFrame:
    """Count, sum, mean, min and max of one column."""
    c = F.col(col)
    return df.agg(
        F.count(c).alias("n"), F.sum(c).alias("total"), F.avg(c).alias("mean"),
        F.min(c).alias("min"), F.max(c).alias("max"),
    )


def distinct_count(df: DataFrame, col: str, name: str = "distinct_values") -> DataFrame:
    """Exact number of distinct non-NULL values of a column."""
    return df.agg(F.count_distinct(F.col(col)).alias(name))


def group_count(df: DataFrame, keys: Sequence[str | Column], col: str | None = None, name: str = "n",
                drop_null_keys: bool = False) -> DataFrame:
    """Rows (or non-NULL values of ``col``) per group."""
    if drop_null_keys:
        for k in keys:
            df = df.filter(F.col(k).isNotNull() if isinstance(k, str) else k.isNotNull())
    measure = F.count(F.lit(1)) if col is None else F.count(F.col(col))
    return df.groupBy(*keys).agg(measure.alias(name))


def distinct_pairs_count(df: DataFrame, group: Sequence[str], entity: str, name: str = "n") -> DataFrame:
    """Distinct ``entity`` values per group, as de-duplication then count.

    The first aggregate spreads (group, entity) pairs by hash of both, so a
    group holding a large share of rows is still split across tasks; the
    second only counts the de-duplicated pairs.
    """
    pairs = df.select(*group, entity).filter(F.col(entity).isNotNull()).distinct()
    return pairs.groupBy(*group).agg(F.count(F.lit(1)).alias(name))


def group_stats(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Count, mean and sum of ``col`` per group."""
    c = F.col(col)
    return df.groupBy(*keys).agg(F.count(c).alias("count"), F.avg(c).alias("mean"), F.sum(c).alias("sum"))


def group_column_counts(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Non-NULL count of every column per group, long form ``(keys, column_name, non_null)``."""
    columns = list(columns or [c for c in df.columns if c not in keys])
    wide = df.groupBy(*keys).agg(*[F.count(F.col(c)).alias(c) for c in columns])
    return wide.unpivot(list(keys), columns, "column_name", "non_null")


def total_per_entity(total: Column, entities: Column) -> Column:
    """Group total divided by its number of distinct entities (NULL when none)."""
    return F.try_divide(total, entities.cast("double"))


def with_share(df: DataFrame, count_col: str, name: str = "percent", digits: int = 2) -> DataFrame:
    """Each row's percentage of the column total, rounded half-up.

    Meant for summaries (one row per category or band): the total is a
    window sum over the whole summary, computed in the same job.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(name, percent_half_up(F.col(count_col), total, digits))


def exact_median(col: str | Column) -> Column:
    """Median with the middle pair averaged (linear interpolation).

    Spark's ``percentile`` keeps a value -> count map per group, so its state
    grows with distinct values, not rows.
    """
    return F.percentile(F.col(col) if isinstance(col, str) else col, F.lit(0.5))


def most_frequent(df: DataFrame, col: str, count_name: str = "n") -> DataFrame:
    """The most frequent non-NULL value and its count; smallest value on ties;
    empty when no value repeats."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return counts.filter(F.col(count_name) > 1).orderBy(F.col(count_name).desc(), F.col(col).asc()).limit(1)


def dispersion(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Sample variance and standard deviation per column (long form)."""
    aggs = []
    for c in cols:
        aggs += [
            F.count(F.col(c)).alias(f"{c}__n"),
            F.var_samp(F.col(c).cast("double")).alias(f"{c}__var"),
            F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__std"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"{c}__n").alias("n"),
                 F.col(f"{c}__var").alias("variance"), F.col(f"{c}__std").alias("std_dev"))
        for c in cols
    ])).alias("_r")
    return wide.select(*keys, rows).select(*keys, "_r.*")


def describe(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (), method: str = "rank") -> DataFrame:
    """Count, mean, sample deviation, min, quartiles (linear interpolation) and
    max of each column, one row per column (and group).

    Moments come from one aggregate pass.  Quartiles are exact either way:
    ``method="rank"`` ranks values with one range shuffle (no task holds a
    whole column); ``method="map"`` uses Spark's ``percentile``, whose state
    is a value-to-count map per group, fine for few distinct values.
    """
    from gristmill.operators.joins import join_null_safe

    keys = list(keys)
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__std"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
        if method == "map":
            aggs.append(F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q"))
    wide = df.groupBy(*keys).agg(*aggs)

    def quart(c: str, i: int) -> Column:
        return F.get(F.col(f"{c}__q"), i) if method == "map" else F.lit(None).cast("double")

    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("measure"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
            quart(c, 0).alias("q1"), quart(c, 1).alias("median"), quart(c, 2).alias("q3"), F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ])).alias("_r")
    out = wide.select(*keys, rows).select(*keys, "_r.*")
    if method == "map":
        return out
    q = rank_quantiles(df, cols, [0.25, 0.5, 0.75], keys)
    joined = join_null_safe(out.drop("q1", "median", "q3"), q, [*keys, "measure"], "left")
    return joined.select(*keys, "measure", "n", "mean", "std", "min", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                         F.col("q2").alias("q3"), "max")


def quantile_iqr(df: DataFrame, cols: Sequence[str], method: str = "rank") -> DataFrame:
    """First and third quartiles (linear interpolation) and their difference,
    per column; NULL figures for a column without values (see :func:`describe`
    for ``method``)."""
    if method == "map":
        aggs = [F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias(c) for c in cols]
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("measure"), F.get(F.col(c), 0).alias("q1"), F.get(F.col(c), 1).alias("q3"))
            for c in cols
        ])).alias("_r")
        out = df.agg(*aggs).select(rows).select("_r.*")
    else:
        names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "measure string, _o int")
        q = rank_quantiles(df, cols, [0.25, 0.75])
        # One row per listed column: a literal table of bounded size.
        out = F.broadcast(names).join(q, "measure", "left").orderBy("_o").select(
            "measure", F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    return out.withColumn("iqr", F.col("q3") - F.col("q1"))


def null_profile(df: DataFrame, with_types: bool = False) -> DataFrame:
    """Per column: type, row count, NULL count and NULL percentage, in one pass."""
    types = dict(df.dtypes)
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    fields = []
    for c in df.columns:
        parts = [F.lit(c).alias("column_name")]
        if with_types:
            parts.append(F.lit(types[c]).alias("data_type"))
        parts += [F.col("__rows").alias("rows"), F.col(c).alias("nulls")]
        fields.append(F.struct(*parts))
    out = wide.select(F.explode(F.array(*fields)).alias("_r")).select("_r.*")
    return out.withColumn("null_percent", F.try_divide(F.col("nulls") * F.lit(100.0), F.col("rows")))


def proportion(df: DataFrame, measures: dict[str, tuple[str, Column]]) -> DataFrame:
    """For each named measure ``(column, predicate)``: matches, non-NULL total and
    their ratio (NULL when the total is 0), all in one pass."""
    aggs = []
    for name, (col, pred) in measures.items():
        aggs += [F.count_if(F.col(col).isNotNull() & pred).alias(f"{name}__m"), F.count(F.col(col)).alias(f"{name}__t")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).alias("measure"), F.col(f"{n}__m").alias("matches"), F.col(f"{n}__t").alias("total"))
        for n in measures
    ])).alias("_r")
    out = wide.select(rows).select("_r.*")
    return out.withColumn("proportion", F.try_divide(F.col("matches").cast("double"), F.col("total")))


def category_distribution(df: DataFrame, col: str, segments: dict[str, Column]) -> DataFrame:
    """Probability of each category within each named segment (a row predicate)."""
    seg = F.explode(F.array(*[F.when(p, F.lit(name)) for name, p in segments.items()]))
    tagged = df.select(seg.alias("segment"), F.col(col)).filter(F.col("segment").isNotNull())
    counts = tagged.groupBy("segment", col).agg(F.count(F.lit(1)).alias("n"))
    totals = tagged.groupBy("segment").agg(F.count(F.lit(1)).alias("segment_n"))
    return counts.join(totals, "segment").withColumn("probability", F.col("n") / F.col("segment_n")).drop("segment_n")


def range_profile(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Min, max, spread and mean of a column per group."""
    v = F.col(col)
    return df.groupBy(*keys).agg(
        F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("mean")
    ).withColumn("spread", F.col("max") - F.col("min"))


def frequency_stats(df: DataFrame, value: str, freq: str) -> DataFrame:
    """Mean, median and mode of a ``(value, frequency)`` table, weighting each
    value by its frequency (the mode is the smallest value on ties)."""
    v, w = F.col(value).cast("double"), F.col(freq)
    return df.agg(
        F.sum(w).alias("n"),
        F.try_divide(F.sum(v * w), F.sum(w)).alias("mean"),
        F.percentile(v, F.lit(0.5), w).alias("median"),
        F.min_by(v, F.struct(-w, v)).alias("mode"),
    )


def aggregate_with(df: DataFrame, keys: Sequence[str], col: str, fns: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Grouped aggregation by named ``Column -> Column`` aggregate callables."""
    return df.groupBy(*keys).agg(*[fn(F.col(col)).alias(name) for name, fn in fns.items()])


def entity_share(df: DataFrame, entity: str, keys: Sequence[str], count_name: str = "total_count",
                 share_name: str = "percentage") -> DataFrame:
    """Distinct entities per group and each group's percentage of the summed
    counts (rounded half-up to two places)."""
    counts = distinct_pairs_count(df, keys, entity, count_name)
    return with_share(counts, count_name, share_name)


def daily_counts(df: DataFrame, ts: Column, key: str | None = None, name: str = "n") -> DataFrame:
    """Rows (or distinct ``key`` values) per calendar day of ``ts``; days
    whose value is NULL or unparsable are left out."""
    days = df.select(F.to_date(ts).alias("day"), *([F.col(key)] if key else [])).filter(F.col("day").isNotNull())
    if key:
        days = days.distinct()
    return days.groupBy("day").agg(F.count(F.lit(1)).alias(name))


def cross_counts(df: DataFrame, row: str, col: str, levels: Sequence | None = None) -> DataFrame:
    """Counts by two columns; long form, or pivoted when the column levels are
    given (a fixed, listed set of output columns)."""
    if levels is None:
        return df.groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    return df.groupBy(row).pivot(col, list(levels)).agg(F.count(F.lit(1))).fillna(0)


def percent_above_baseline(df: DataFrame, col: str, baseline: float = 0.5, flag_quantile: float = 0.75) -> DataFrame:
    """How far each row's ``col`` lies above a quantile of the column (the
    median by default), in percent, with a flag for the top quantile."""
    from gristmill.operators.features import fit_row

    s = fit_row(df, {"base": F.percentile(col, F.lit(baseline)), "top": F.percentile(col, F.lit(flag_quantile))})
    return df.withColumns({
        "pct_above_baseline": F.lit(100.0) * (F.col(col) / s["base"] - F.lit(1.0)),
        "top_quantile": F.col(col) >= s["top"],
    })


def term_counts_by(df: DataFrame, key: str, groups: Column, terms: Column, limit: int | None = None,
                   group_name: str = "group", term_name: str = "term") -> DataFrame:
    """Distinct ``key`` values per (group, term) for array columns ``groups``
    and ``terms``, ranked within each group (most frequent first, ties by term).

    Each document counts once per distinct group and term; NULL groups and
    terms are ignored.  ``limit`` keeps the top ranks of each group (none by
    default).  Places are counted across tasks, so a group with very many
    terms isn't ranked in one.
    """
    from gristmill.operators.order import with_positions

    rows = df.select(key, F.explode(groups).alias(group_name), terms.alias("_terms"))
    rows = rows.select(key, group_name, F.explode("_terms").alias(term_name))
    rows = rows.filter(F.col(group_name).isNotNull() & F.col(term_name).isNotNull()).distinct()
    counts = rows.groupBy(group_name, term_name).agg(F.count(F.lit(1)).alias("reports"))
    ranked = with_positions(counts, [F.col("reports").desc(), F.col(term_name).asc()], "rank", group=[group_name])
    ranked = ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))
    return ranked.filter(F.col("rank") <= limit) if limit else ranked


def rank_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], keys: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics:
    ``(keys, measure, q0, q1, ...)`` for each column.

    Rows are counted per ``(keys, measure, value)`` first, so a frequent value
    is one row.  The counts are spread by ranges of value, and running totals
    within and before each range tell which value stands at a position.  No
    task holds a whole column.  Groups with no values are absent.
    """
    from gristmill.operators.joins import join_null_safe

    group = [*keys, "measure"]
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("_v")) for c in cols]))
    long = df.select(*keys, stacked.alias("_m")).select(*keys, "_m.*").filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = long.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_c"))
    # Kept in the shared folder, so a retried task finds the ranges as they were.
    ranged = counts.repartitionByRange(*group, "_v").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    ranges = ranged.groupBy(*group, "_part").agg(F.sum("_c").alias("_n"))
    whole = Window.partitionBy(*group)
    ranges = ranges.select(*group, "_part", (F.sum("_n").over(whole.orderBy("_part")) - F.col("_n")).alias("_before"),
                           F.sum("_n").over(whole).alias("_total"))
    within = F.sum("_c").over(Window.partitionBy(*group, "_part").orderBy("_v"))
    placed = join_null_safe(ranged.withColumn("_end", within), ranges, [*group, "_part"]).withColumn("_end", F.col("_before") + F.col("_end"))

    def value_at(position: Column) -> Column:
        return F.max(F.when((F.col("_end") - F.col("_c") <= position) & (position < F.col("_end")), F.col("_v")))

    place = [(F.col("_total") - 1) * float(p) for p in probs]
    found = placed.groupBy(*group).agg(
        F.max("_total").alias("_total"),
        *[value_at(F.floor(h)).alias(f"_lo{i}") for i, h in enumerate(place)],
        *[value_at(F.ceil(h)).alias(f"_hi{i}") for i, h in enumerate(place)])
    return found.select(*group, *[
        (F.col(f"_lo{i}") + (h - F.floor(h)) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}") for i, h in enumerate(place)])

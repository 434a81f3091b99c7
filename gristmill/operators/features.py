"""Cleaning and feature preparation: missing values, recoding, binning,
encoding, scaling and repeatable splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_row(df: DataFrame, aggs: Mapping[str, Column]) -> dict[str, Column]:
    """Fit summary statistics: run one aggregate now and return its values as
    typed literal columns.

    This is the ``fit`` half of a fit/transform pair (as for a scaler): the
    result is one row of a few numbers, and inlining them as literals keeps
    the transform a plain projection, instead of re-evaluating a subquery at
    every place a statistic is used.
    """
    fitted = df.agg(*[a.alias(n) for n, a in aggs.items()])
    types = dict(fitted.dtypes)
    row = fitted.first()
    return {n: F.lit(row[n]).cast(types[n]) for n in aggs}


def fill_missing(df: DataFrame, values: Mapping[str, object], blank_as_missing: bool = True) -> DataFrame:
    """Replace NULL (and, for text, blank) values column by column."""
    types = dict(df.dtypes)
    exprs = {}
    for c, v in values.items():
        col = F.col(c)
        if blank_as_missing and types.get(c) == "string":
            # Only blank text counts as missing; other values keep their spaces.
            col = F.when(F.trim(col) != F.lit(""), col)
            exprs[c] = F.coalesce(col, F.lit(v)) if v is not None else col
        else:
            exprs[c] = F.coalesce(col, F.lit(v).cast(types[c]))
    return df.withColumns(exprs)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows missing any listed column (or any column at all)."""
    for c in subset or df.columns:
        df = df.filter(F.col(c).isNotNull())
    return df


def drop_columns(df: DataFrame, names: Sequence[str] = (), ranges: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Drop columns by name, and by name range (both ends included, in schema order)."""
    cols = list(df.columns)
    doomed = set(names)
    for first, last in ranges:
        i, j = cols.index(first), cols.index(last)
        doomed.update(cols[i : j + 1])
    return df.drop(*[c for c in cols if c in doomed])


def flag_rows(df: DataFrame, name: str, predicate: Column) -> DataFrame:
    """Store a predicate as a boolean column (NULL counts as false)."""
    return df.withColumn(name, F.coalesce(predicate, F.lit(False)))


def recode(col: Column, mapping: Mapping[object, object], keep_unmatched: bool = True) -> Column:
    """Whole-value replacement from a literal mapping; unmatched values stay
    as they are (or become NULL)."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(lookup, col)
    return F.coalesce(hit, col) if keep_unmatched else hit


def band(col: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed bin ``(edges[i], edges[i+1]]`` holding ``col``;
    NULL outside ``(edges[0], edges[-1]]`` or for NULL."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_table(spark: SparkSession, labels: Sequence[str], label_col: str, order_col: str) -> DataFrame:
    """A small literal table of bin labels and their 1-based order."""
    return spark.createDataFrame([(lab, i + 1) for i, lab in enumerate(labels)], f"{label_col} string, {order_col} int")


def label_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Codes 0..m-1 for each column's distinct non-NULL values in binary string
    order, long form ``(column_name, value, code)``.

    Distinct values are numbered with distributed positions within their
    column, so a column with very many values is not ranked in one task.
    """
    from gristmill.operators.order import with_positions

    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_v")).select("_v.*").filter(F.col("value").isNotNull()).distinct()
    values = values.withColumn("_b", F.col("value").cast("binary"))
    placed = with_positions(values, [F.col("_b").asc()], "_code", group=["column_name"])
    return placed.select("column_name", "value", F.col("_code").cast("int").alias("code"))


def label_encode(df: DataFrame, cols: Sequence[str], suffix: str = "_code") -> DataFrame:
    """Add integer code columns (see :func:`label_codes`) joined back by value."""
    codes = label_codes(df, cols)
    out = df
    for c in cols:
        table = codes.filter(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(c + suffix))
        out = out.join(table, c, "left")
    return out


def level_columns(df: DataFrame, cols: Sequence[str]) -> dict[tuple[str, str], str]:
    """A column name for each level of ``cols``: ``(column, level) -> <column>_<level>``.

    Levels come in code-point order.  Spark doesn't tell capitals in column
    names apart, so a name that is taken gets a number.  Only the distinct
    levels reach the driver, which needs them as names.
    """
    held = F.array(*[F.struct(F.lit(k).alias("at"), F.col(c).cast("string").alias("level")) for k, c in enumerate(cols)])
    rows = df.select(F.inline(held)).filter(F.col("level").isNotNull()).distinct().collect()
    names, taken = {}, {c.lower() for c in df.columns}
    for at, level in sorted(map(tuple, rows)):
        name = base = f"{cols[at]}_{level}"
        n = 1
        while name.lower() in taken:
            n += 1
            name = f"{base}_{n}"
        taken.add(name.lower())
        names[cols[at], level] = name
    return names


def one_hot(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace ``cols`` by one 0/1 column for each of their levels, however many.

    A row with NULL has 0 in all columns of that column's levels.
    """
    names = level_columns(df, cols)
    text = {c: F.col(c).cast("string") for c in cols}
    held = [F.coalesce(text[c] == F.lit(level), F.lit(False)).cast("int").alias(name) for (c, level), name in names.items()]
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in cols], *held)


def standard_scale(df: DataFrame, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """Z-scores with population standard deviation; a constant column gives 0.

    Means and deviations are fitted in one aggregate pass and inlined as
    literals, so the table is not joined to its own statistics.
    """
    stats = fit_row(df, {f"{c}__m": F.avg(F.col(c)) for c in cols} | {f"{c}__s": F.stddev_pop(F.col(c)) for c in cols})
    exprs = {}
    for c in cols:
        m, s = stats[f"{c}__m"], stats[f"{c}__s"]
        exprs[c + suffix] = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(s > 0, (F.col(c) - m) / s).otherwise(F.lit(0.0))
    return df.withColumns(exprs)


def hash_split(key: Column, seed: int = 0, fraction: float = 0.8, buckets: int = 1_000_000) -> Column:
    """``"train"`` or ``"test"`` from a hash of ``(seed, key)`` alone, so the split
    does not depend on row order or partitioning."""
    u = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(buckets))
    return F.when(u < F.lit(int(round(fraction * buckets))), F.lit("train")).otherwise(F.lit("test"))


def bin_values(df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str], name: str | None = None) -> DataFrame:
    """Add the label of the right-closed bin holding ``col`` (see :func:`band`)."""
    return df.withColumn(name or f"{col}_bin", band(F.col(col), edges, labels))


def parse_dates(df: DataFrame, cols: Sequence[str], fmt: str | None = None) -> DataFrame:
    """Parse text columns to dates with one pattern, or trying the compact,
    ISO and month-first patterns when ``fmt`` is None; invalid text gives NULL."""
    from gristmill.functions.dates import parse_date, parse_date_any

    return df.withColumns({c: parse_date(F.col(c), fmt) if fmt else parse_date_any(F.col(c)) for c in cols})


def parse_numbers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse text columns to doubles; blank or non-numeric text gives NULL."""
    from gristmill.functions.numbers import parse_number

    return df.withColumns({c: parse_number(F.col(c)) for c in cols})

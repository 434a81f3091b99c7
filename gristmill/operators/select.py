"""Projections, renames, filters and predicates over whole tables.

All of these are Catalyst expressions, so simple comparisons, ranges,
prefixes and IN lists on scan columns are pushed into the Parquet reader.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristmill.functions.text import contains_phrase

_OPS = {"==": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}


def select_columns(df: DataFrame, cols: Sequence[str | int]) -> DataFrame:
    """Pick and reorder columns by name or zero-based position."""
    names = [df.columns[c] if isinstance(c, int) else c for c in cols]
    return df.select(*[F.col(f"`{n}`") for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names may hold spaces."""
    return df.withColumnsRenamed(dict(mapping))


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Keep rows where ``col <op> value`` (``==``, ``!=``, ``<``, ``<=``, ``>``, ``>=``)."""
    return df.filter(_OPS[op](F.col(col), F.lit(value)))


def filter_like(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Case-sensitive prefix match (leading spaces count)."""
    return df.filter(F.col(col).startswith(prefix))


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Inclusive range; for timestamps a date bound means that midnight."""
    return df.filter(F.col(col).between(F.lit(lo), F.lit(hi)))


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Membership in a list of values."""
    return df.filter(F.col(col).isin(list(values)))


def filter_multiples(df: DataFrame, col: str, n: int) -> DataFrame:
    """Keep values divisible by ``n``."""
    return df.filter(F.pmod(F.col(col), F.lit(n)) == 0)


def case_when(df: DataFrame, name: str, branches: Sequence[tuple[Column, Column | object]], default=None) -> DataFrame:
    """Add a column from ordered ``(condition, value)`` branches; the first
    matching branch wins, then ``default``."""
    expr = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return df.withColumn(name, expr)


def even_sum_else_difference(x: Column, y: Column) -> Column:
    """``x + y`` when both are even, otherwise ``x - y``."""
    both_even = (F.pmod(x, F.lit(2)) == 0) & (F.pmod(y, F.lit(2)) == 0)
    return F.when(both_even, x + y).otherwise(x - y)


def _path_value(path: str) -> tuple[str, str | None]:
    """Split ``array_col.field`` or ``struct_col.field`` into its head and rest."""
    head, _, rest = path.partition(".")
    return head, rest or None


def search_nested(df: DataFrame, path: str, value) -> DataFrame:
    """Documents whose struct field, or any array element's field, equals ``value``.

    One row per document: the test is an ``exists`` over the array, not an
    explode.  Unknown fields fail at analysis.
    """
    head, rest = _path_value(path)
    dtype = dict((f.name, f.dataType) for f in df.schema.fields)[head]
    if dtype.typeName() == "array":
        pred = F.exists(head, lambda e: (e.getField(rest) if rest else e) == F.lit(value))
    else:
        col = F.col(head)
        for part in (rest.split(".") if rest else []):
            col = col.getField(part)
        pred = col == F.lit(value)
    return df.filter(pred)


def search_phrase(df: DataFrame, array_col: str, phrase: str) -> DataFrame:
    """Documents with ``phrase`` as whole words, ignoring case, in any element
    of a text array."""
    return df.filter(F.exists(array_col, lambda x: contains_phrase(x, phrase)))

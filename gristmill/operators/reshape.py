"""Set operations and reshaping: distinct rows, unions, folding minor
categories, wide-to-long and array-to-column conversions, and applying a
column function across a table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Unique values or tuples of the given columns (all columns by default)."""
    return (df.select(*cols) if cols else df).distinct()


def append_rows(df: DataFrame, other: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates."""
    return df.unionByName(other, allowMissingColumns=allow_missing)


def fold_categories(df: DataFrame, col: str, keep: Sequence[str], count_col: str, other: str = "Other") -> DataFrame:
    """Replace every category outside ``keep`` by one catch-all row whose
    count is their sum (computed, never typed in)."""
    label = F.when(F.col(col).isin(list(keep)), F.col(col)).otherwise(F.lit(other))
    return df.groupBy(label.alias(col)).agg(F.sum(count_col).alias(count_col))


def columns_to_rows(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "column_name",
                    value: str = "value") -> DataFrame:
    """Wide to long: one row per id and listed column."""
    return df.unpivot(list(ids), list(cols), name, value)


def array_to_columns(df: DataFrame, col: str, names: Sequence[str]) -> DataFrame:
    """Spread a feature array into named columns (missing positions are NULL)."""
    return df.select(*[c for c in df.columns if c != col], *[F.get(F.col(col), i).alias(n) for i, n in enumerate(names)])


def columns_to_array(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Gather numeric columns into one ``array<double>`` column."""
    return df.select(*[c for c in df.columns if c not in cols], F.array(*[F.col(c).cast("double") for c in cols]).alias(name))


def map_columns(df: DataFrame, fn: Callable[[Column], Column], exclude: Sequence[str] = ()) -> DataFrame:
    """Apply a ``Column -> Column`` function to every column except ``exclude``."""
    return df.withColumns({c: fn(F.col(c)) for c in df.columns if c not in exclude})


def map_groups(col: Column, groups: Mapping[str, Sequence[str]]) -> Column:
    """Map each value to the name of the group listing it; unmatched is NULL.

    The mapping is a literal map expression, evaluated inside the projection.
    """
    lookup = F.create_map(*[F.lit(x) for g, members in groups.items() for m in members for x in (m, g)])
    return F.try_element_at(lookup, col)

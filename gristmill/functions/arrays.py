"""Array, matrix and map column functions.

Vectors are ``array<double>`` columns and matrices ``array<array<double>>``;
all maths uses higher-order functions, so nothing leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flatten_without(col: Column, value) -> Column:
    """Flatten one level of nesting and remove every element equal to ``value``,
    keeping order and repeats."""
    return F.array_remove(F.flatten(col), value)


def remove_nulls(col: Column) -> Column:
    """Drop NULL elements, keeping order and repeats."""
    return F.filter(col, lambda x: x.isNotNull())


def clean_map_values(col: Column, chars: str) -> Column:
    """Delete the given characters from every value of a string map."""
    return F.transform_values(col, lambda k, v: F.translate(v, chars, ""))


def matrix_cell(col: Column, row: int, column: int) -> Column:
    """One cell of a nested array, zero-based; NULL when out of range."""
    return F.get(F.get(col, row), column)


def matrix_column(col: Column, column: int) -> Column:
    """One column of a nested array as an array, zero-based."""
    return F.transform(col, lambda r: F.get(r, column))


def array_shape(col: Column, depth: int) -> Column:
    """Sizes along the first ``depth`` levels of a nested array, outer level first.

    A level has a size if all its arrays agree in it; it is NULL where they
    differ (a ragged array) or where there are none (the level above has size 0).
    """
    sizes, level = [F.size(col)], col
    for _ in range(depth - 1):
        found = F.array_distinct(F.transform(level, F.size))
        sizes.append(F.when(F.size(found) == 1, F.get(found, 0)))
        level = F.flatten(level)
    return F.when(col.isNotNull(), F.array(*sizes))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length vectors; raises on a length mismatch."""
    a, b = _c(a), _c(b)
    checked = F.when(F.size(a) == F.size(b), a).otherwise(
        F.raise_error(F.lit("vectors differ in length")).cast("array<double>")
    )
    return F.aggregate(F.zip_with(checked, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    """Euclidean length of a vector."""
    a = _c(a)
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


def vector_angle(a: Column, b: Column) -> Column:
    """Angle between two vectors in radians; cosine clamped to [-1, 1];
    NULL when either vector has zero length."""
    a, b = _c(a), _c(b)
    denom = norm(a) * norm(b)
    cosine = dot(a, b) / denom
    clamped = F.when(cosine > 1.0, F.lit(1.0)).when(cosine < -1.0, F.lit(-1.0)).otherwise(cosine)
    return F.when(denom > 0, F.acos(clamped))


def vectors_orthogonal(angle: Column, tol: float = 0.01) -> Column:
    """True when an angle is within ``tol`` of a right angle; NULL angle gives NULL."""
    return F.when(angle.isNotNull(), F.abs(F.lit(math.pi / 2) - angle) < F.lit(tol))


def matrix_row_dot(col: Column, i: int | Column, j: int | Column) -> Column:
    """Dot product of rows ``i`` and ``j`` of a matrix, zero-based."""
    return dot(F.get(col, i), F.get(col, j))


def matrix_elementwise(a: Column, b: Column, op: str = "div") -> Column:
    """Cell-wise division or product of two matrices of the same shape.

    Mismatched shapes raise an error; division by zero gives NULL.
    """
    def cell(x, y):
        return F.try_divide(x, y) if op == "div" else x * y

    same_rows = F.size(a) == F.size(b)
    rows = F.zip_with(
        a,
        b,
        lambda ra, rb: F.when(F.size(ra) == F.size(rb), F.zip_with(ra, rb, cell)).otherwise(
            F.raise_error(F.lit("matrix shapes differ")).cast("array<double>")
        ),
    )
    return F.when(same_rows, rows).otherwise(F.raise_error(F.lit("matrix shapes differ")).cast("array<array<double>>"))


def matrix_select(col: Column | str, row: int | None = None, column: int | None = None) -> Column:
    """One cell (row and column given), one row, or one column of a nested
    array, zero-based; out-of-range positions give NULL."""
    col = _c(col)
    if row is not None and column is not None:
        return matrix_cell(col, row, column)
    if row is not None:
        return F.get(col, row)
    return matrix_column(col, column)

"""Numeric column functions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_half_up(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` for integer counts, rounded half-up exactly.

    Integer arithmetic avoids binary rounding surprises: the result is the
    exactly rounded percentage, as a double.  NULL when ``whole`` is 0 or NULL.
    """
    scale = 10 ** (digits + 2)
    num = part.cast("long") * F.lit(2 * scale) + whole.cast("long")
    den = whole.cast("long") * F.lit(2)
    return F.when(whole > 0, F.floor(num / den).cast("long").cast("double") / F.lit(float(10**digits)))


def fahrenheit_from_kelvin(col: Column) -> Column:
    """Kelvin to Fahrenheit: ``1.8 * K - 459.67``."""
    return F.lit(1.8) * col - F.lit(459.67)


def celsius_from_fahrenheit(col: Column) -> Column:
    """Fahrenheit to Celsius: ``(F - 32) * 5 / 9``."""
    return (col - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def convert_temperature(col: Column, src: str, dst: str) -> Column:
    """Convert between ``K``, ``F`` and ``C`` scales."""
    if src == dst:
        return col
    to_f = {"K": fahrenheit_from_kelvin, "F": lambda c: c, "C": lambda c: c * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)}
    from_f = {"F": lambda c: c, "C": celsius_from_fahrenheit, "K": lambda c: (c + F.lit(459.67)) / F.lit(1.8)}
    return from_f[dst](to_f[src](col))


def parse_number(col: Column) -> Column:
    """Text to double; blank or non-numeric text gives NULL, and so does a number too large for a double.

    The cast alone would also take type suffixes ("34f") and names ("NaN", "Infinity").
    """
    text = F.trim(col)
    number = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text).try_cast("double")
    return F.when(F.abs(number) < F.lit(math.inf), number)


def to_decimal(col: Column, precision: int = 18, scale: int = 2) -> Column:
    """Fixed-point cast for money."""
    return col.cast(f"decimal({precision},{scale})")


def nan_to_null(col: Column) -> Column:
    """Turn NaN into NULL so NaN never sorts or compares as a number."""
    return F.when(~F.isnan(col), col)


def column_math(col: Column, op: str, arg: float | None = None) -> Column:
    """One arithmetic step: mul, div, pow, sqrt or ln; undefined results are NULL."""
    if op == "mul":
        return col * F.lit(arg)
    if op == "div":
        return F.try_divide(col, F.lit(arg))
    if op == "pow":
        return F.pow(col, F.lit(arg))
    if op == "sqrt":
        return F.when(col >= 0, F.sqrt(col))
    if op == "ln":
        return F.when(col > 0, F.log(col))
    raise ValueError(f"unknown operation {op!r}")


def is_multiple(col: Column, step: float) -> Column:
    """True where ``col`` is an exact whole multiple of ``step`` (0 included)."""
    return F.pmod(col, F.lit(step)) == F.lit(0.0)


PI = math.pi


def round_columns(df, digits: int = 2, mode: str = "half_up"):
    """Round every floating or decimal column: ``half_up`` (SQL ``ROUND``) or
    ``half_even`` (banker's rounding)."""
    from pyspark.sql import functions as F

    fn = F.round if mode == "half_up" else F.bround
    numeric = [c for c, t in df.dtypes if t in ("double", "float") or t.startswith("decimal")]
    return df.withColumns({c: fn(F.col(c), digits) for c in numeric})

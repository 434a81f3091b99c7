"""Date and time column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(col: Column, fmt: str = "yyyyMMdd") -> Column:
    """Text to date with an explicit pattern; invalid or NULL text gives NULL."""
    return F.try_to_date(col, fmt)


def parse_date_any(col: Column, formats: tuple[str, ...] = ("yyyyMMdd", "yyyy-MM-dd", "M/d/yyyy")) -> Column:
    """Text to date trying several patterns in turn (compact, ISO, month-first)."""
    return F.coalesce(*[F.try_to_date(col, f) for f in formats])


def parse_timestamp(col: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to a zone-free timestamp; invalid text gives NULL.

    Parsed straight to wall-clock time, so the session time zone (and its
    daylight-saving gaps) never shifts a reading.
    """
    valid = F.try_to_timestamp(col, F.lit(fmt)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(col, F.lit(fmt)))


def day_of_year(col: Column) -> Column:
    """1-based ordinal day (1..366); years pooled, so days after 29 February
    shift by one in leap years."""
    return F.dayofyear(col)


def day_start(date_text: str) -> Column:
    """Midnight at the start of a ``yyyy-MM-dd`` day, as a zone-free timestamp."""
    return F.lit(date_text).cast("date").cast("timestamp_ntz")


def deadline_status(start: Column, end: Column, days: Column) -> Column:
    """Compare the date of ``end`` with the date of ``start`` plus ``days``.

    Late, Early or On Time; Not Yet Returned when ``end`` (or anything it is
    compared with) is NULL.
    """
    due = F.date_add(F.to_date(start), days.cast("int"))
    returned = F.to_date(end)
    return (
        F.when(returned.isNull() | due.isNull(), F.lit("Not Yet Returned"))
        .when(returned > due, F.lit("Late"))
        .when(returned < due, F.lit("Early"))
        .otherwise(F.lit("On Time"))
    )


def date_parts(col: Column) -> dict[str, Column]:
    """Date, year and zero-padded day of year of a timestamp or date."""
    return {
        "date": F.to_date(col),
        "year": F.year(col),
        "day_of_year": F.lpad(F.dayofyear(col).cast("string"), 3, "0"),
    }

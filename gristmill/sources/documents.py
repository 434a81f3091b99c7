"""Nested documents: normalising arrays of structs into related tables and
lifting fields out of stored JSON text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType


def child_table(df: DataFrame, key: str, array_col: str, value_name: str | None = None) -> DataFrame:
    """One row per element of ``array_col`` with the parent key and the
    element's zero-based position; struct elements are spread into columns.

    ``posexplode`` is a generator inside the scan stage: no shuffle, and
    parents with empty arrays simply add no rows.
    """
    exploded = df.select(key, F.posexplode(array_col).alias("position", "_e"))
    etype = dict((f.name, f.dataType) for f in df.schema.fields)[array_col].elementType
    if isinstance(etype, StructType):
        return exploded.select(key, F.col("position").cast("int").alias("position"), "_e.*")
    return exploded.select(key, F.col("position").cast("int").alias("position"), F.col("_e").alias(value_name or array_col))


def normalize_nested(df: DataFrame, key: str, arrays: Sequence[str]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split documents into a parent table (scalars and array sizes) and one
    child table per array, all sharing ``key``."""
    parent_cols = [F.col(c) for c in df.columns if c not in arrays]
    sizes = [F.coalesce(F.size(a), F.lit(0)).cast("int").alias(f"n_{a}") for a in arrays]
    parent = df.select(*parent_cols, *sizes)
    return parent, {a: child_table(df, key, a) for a in arrays}


def is_json(body: Column) -> Column:
    """True for exactly one valid JSON value, with nothing after it.

    Field parsing alone also takes single quotes, a bare NaN and trailing text;
    as the only element of an array the text can't have these.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    return (wrapped.isNotNull() & F.try_variant_get(wrapped, "$[0]", "variant").isNotNull()
            & F.try_variant_get(wrapped, "$[1]", "variant").isNull())


def extract_json_fields(body: Column, schema: StructType | str, paths: Mapping[str, str],
                        corrupt_field: str | None = None) -> tuple[Column, dict[str, Column]]:
    """Parse JSON text once and lift named paths; returns ``(all_present, fields)``.

    ``all_present`` is true only when the text is valid JSON and every path is
    non-NULL, so callers can accept or reject whole records.  Give
    ``corrupt_field`` (a string field of ``schema``) to reject text that is
    not valid JSON even when some fields could be read before the break.
    """
    options = {"mode": "PERMISSIVE"}
    if corrupt_field:
        options["columnNameOfCorruptRecord"] = corrupt_field
    parsed = F.from_json(body, schema, options)
    fields = {}
    for name, path in paths.items():
        col = parsed
        for part in path.split("."):
            col = col.getField(part)
        fields[name] = col
    present = parsed.getField(corrupt_field).isNull() if corrupt_field else F.lit(True)
    present = present & is_json(body)
    for col in fields.values():
        present = present & col.isNotNull()
    return F.coalesce(present, F.lit(False)), fields


def read_json_records(df: DataFrame, col: str, record_schema: StructType | str, field: str = "results",
                      keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of the array ``field`` in stored JSON replies, beside the columns ``keep``.

    Replies that aren't valid JSON give no rows, not even for elements that
    could be read before the break; :func:`broken_replies` has these.  Neither
    do NULL elements.
    """
    record = StructType.fromDDL(record_schema) if isinstance(record_schema, str) else record_schema
    schema = StructType([StructField(field, ArrayType(record))])
    elements = F.from_json(F.when(is_json(F.col(col)), F.col(col)), schema).getField(field)
    return df.select(*keep, F.explode(elements).alias("_e")).filter(F.col("_e").isNotNull()).select(*keep, "_e.*")


def broken_replies(df: DataFrame, col: str) -> DataFrame:
    """The rows whose reply isn't valid JSON, a missing one included."""
    return df.filter(~F.coalesce(is_json(F.col(col)), F.lit(False)))


def read_json_counts(df: DataFrame, col: str, key: str = "term", title: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Stored count replies as ``(key, count)`` rows, beside the columns ``keep``.

    ``key`` is ``term`` or ``time``.  With ``title``, terms are written for
    display, and those that then are equal in one reply are added up.
    """
    from gristmill.functions.text import title_case

    rows = read_json_records(df, col, f"{key} string, count bigint", keep=keep).filter(F.col(key).isNotNull())
    if title:
        rows = rows.groupBy(*keep, title_case(F.col(key)).alias(key)).agg(F.sum("count").alias("count"))
    return rows

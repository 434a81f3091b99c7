"""Comparing a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "as_tuple") and not isinstance(v, tuple):  # Decimal
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(spark_rows, duck_rows, rel_tol: float = 1e-6) -> tuple[bool, str]:
    """Order-insensitive comparison of two row lists with a float tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False, f"width {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""


_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date",
          "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean"}


def spark_type(duck_type) -> str:
    """The Spark simple type name matching a DuckDB result type."""
    t = str(duck_type)
    if t in _TYPES:
        return _TYPES[t]
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    if t.endswith("[]"):
        return f"array<{spark_type(t[:-2])}>"
    return t


def compare(df, con, sql: str) -> tuple[bool, str]:
    """Run ``sql`` in DuckDB and compare with the rows, column names and
    column types of ``df``."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    types = [spark_type(d[1]) for d in res.description]
    duck_rows = res.fetchall()
    if list(df.columns) != cols:
        return False, f"columns {df.columns} != {cols}"
    if [t for _, t in df.dtypes] != types:
        return False, f"types {df.dtypes} != {types}"
    return rows_equal([tuple(r) for r in df.collect()], duck_rows)

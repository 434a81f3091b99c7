"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gristmill.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back.

    Lost executors don't lose it, later steps don't compute it again, and Spark
    knows its size when it plans them.  Unlike a checkpoint it also forgets
    what was deduced about its columns, which grows from round to round in a loop.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

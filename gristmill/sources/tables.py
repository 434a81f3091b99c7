"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gristmill.sources.schemas import TABLES

#: A stream's batch takes files of about this size together.
BATCH_BYTES = 1 << 30


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table, with its declared schema when one is known.

    Column pruning and filter push-down reach the Parquet scan because the
    result is a plain relation: later ``select``/``filter`` calls shape the scan.
    """
    reader = spark.read
    schema = TABLES.get(name) if declared else None
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a directory on its file system (any Hadoop scheme)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a table's files as a stream, oldest file first, with the declared schema.

    A batch takes ``files_per_batch`` files, or by default as many as make up
    ``BATCH_BYTES``: each batch has a fixed cost, however small its files are.
    A table stored as a folder streams its part files; a table stored as one
    file streams that file from its parent folder.
    """
    path = table_path(data_dir, name)
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(TABLES[name]).option(*limit)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)

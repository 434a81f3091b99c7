"""File sinks and round trips: headed CSV, published views, per-key datasets."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


# Marker the reader gives quoted empty fields, so they are told apart from NULL.
_EMPTY_MARK = "\u0000<empty>\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a headed, comma-separated CSV folder (no index column).

    Text is quoted when it holds the separator, quotes or line breaks,
    surrounding spaces are kept, empty text is written as ``""`` (unlike
    NULL, which is written as nothing) and doubles are written at full
    precision, so :func:`read_csv` with the same schema returns the same values.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ",",
             multi_line: bool | None = None) -> DataFrame:
    """Read a headed CSV folder or file, with a declared schema when given
    (types are inferred only when no schema is passed).

    A file can be split among tasks unless a quoted value has a line break.  By
    default the lines are looked through for such values first; ``multi_line``
    says beforehand whether there are any.
    """
    if multi_line is None:
        multi_line = not spark.read.text(path).filter(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()
    reader = (
        spark.read.option("header", True).option("sep", sep).option("escape", '"').option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK).option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    # A quoted empty field is empty text; an unquoted empty field is NULL.
    fixed = {
        f.name: F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name))
        for f in df.schema.fields
        if f.dataType.typeName() == "string"
    }
    return df.withColumns(fixed) if fixed else df


def publish_result(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Publish a result as a named temporary view, optionally also as Parquet."""
    df.createOrReplaceTempView(name)
    if path is not None:
        df.write.mode("errorifexists").parquet(path)
    return df


_FOLDER = "key_folder"


def _folder_code(value: Column) -> Column:
    return F.concat(F.lit("k"), F.hex(F.encode(value.cast("string"), "UTF-8")))


def split_by_key(df: DataFrame, key: str, path: str, mode: str = "errorifexists") -> str:
    """Write one folder per value of ``key`` (NULL values get their own folder).

    Folders are named by a code of the value, and the value itself stays in the
    files, so text such as "01" or "" comes back as it was.
    """
    df.withColumn(_FOLDER, _folder_code(F.col(key))).write.mode(mode).partitionBy(_FOLDER).parquet(path)
    return path


def read_key(spark: SparkSession, path: str, key: str, value) -> DataFrame:
    """Read back the rows of one key value; partition pruning reads only its folder."""
    code = F.col(_FOLDER)
    found = spark.read.parquet(path).filter(code.isNull() if value is None else code == _folder_code(F.lit(value)))
    return found.drop(_FOLDER)

"""Stored embedding vectors as columns, and their shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.functions.arrays import array_shape
from gristmill.operators.reshape import array_to_columns
from gristmill.sources.tables import read_table


def embedding_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding with one column per dimension (``d000``, ``d001``, ...) beside its label.

    There are as many columns as the longest embedding needs; dimensions that a
    shorter one lacks are NULL.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    return array_to_columns(vectors, "embedding", [f"d{k:03}" for k in range(longest)])


def embedding_shapes(spark: SparkSession, data_dir: str, width: int = 8) -> DataFrame:
    """How many embeddings fill a matrix with rows of ``width``, by shape.

    ``rows`` and ``columns`` are the matrix's sizes.  ``form`` tells a full
    ``matrix`` from a ``ragged`` one, whose last row is shorter, and from
    embeddings that are ``empty`` or ``missing``.
    """
    vector = F.col("embedding")
    starts = F.when(F.size(vector) > 0, F.sequence(F.lit(1), F.size(vector), F.lit(width))).when(vector.isNotNull(), F.array().cast("array<int>"))
    shape = array_shape(F.transform(starts, lambda at: F.slice(vector, at, F.lit(width))), 2)
    rows, columns = F.get("_s", 0), F.get("_s", 1)
    form = F.when(rows.isNull(), "missing").when(rows == 0, "empty").when(columns.isNull(), "ragged").otherwise("matrix")
    shapes = read_table(spark, data_dir, "embeddings").select(shape.alias("_s"))
    return shapes.groupBy(rows.alias("rows"), columns.alias("columns"), form.alias("form")).agg(F.count(F.lit(1)).alias("embeddings"))


EMBEDDING_SHAPES_SQL = """
WITH s AS (SELECT CASE WHEN len(embedding) = 0 THEN 0 ELSE ceil(len(embedding) / 8.0) END::INTEGER AS rows, len(embedding) AS n FROM embeddings)
SELECT rows, CASE WHEN n = 0 THEN NULL WHEN n % 8 = 0 THEN 8 WHEN n < 8 THEN n END::INTEGER AS columns,
  CASE WHEN n IS NULL THEN 'missing' WHEN n = 0 THEN 'empty' WHEN n > 8 AND n % 8 > 0 THEN 'ragged' ELSE 'matrix' END AS form,
  count(*)::BIGINT AS embeddings FROM s GROUP BY ALL
"""

"""Keyed tables fed by micro-batches.

A table's folder has three parts:

* ``changes/batch=<id>``: one row for each key that a batch changed.  Batches
  only add files, so a crash can't damage what is stored, and a batch that is
  run again leaves copies which fold away on reading.
* ``merged/<name>``: the table itself with one row per key, in a new folder for
  each publication.
* ``published``: which merged folder holds which batches.  A row is added once
  that folder is complete, so readers never meet half a table.

A publication reads the one before and the batches since.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gristmill.operators.changes import latest_by

BATCH = "batch"
_PUBLISHED = "through long, folder string"


def open_table(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Make the parts of the table that readers expect, without any rows."""
    for part, columns in ((f"changes/{BATCH}=-1", schema), ("published", _PUBLISHED)):
        spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{folder}/{part}")


def append_changes(batch: DataFrame, batch_id: int, folder: str, keys: Sequence[str], version: str | None = None) -> None:
    """Store what a batch says about each key: its row with the greatest ``version``,
    or its only row where no version is given."""
    changes = latest_by(batch, keys, version) if version else batch
    changes.write.mode("append").parquet(f"{folder}/changes/{BATCH}={batch_id}")


def publish(spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str], version: str = BATCH,
            partition_by: Sequence[str] = ()) -> DataFrame:
    """Merge all stored changes into one row per key, that with the greatest ``version``, and return the table.

    By default a later batch replaces what earlier ones said about a key.
    ``schema`` has the table's columns.
    """
    last = spark.read.schema(_PUBLISHED).parquet(f"{folder}/published").orderBy(F.col("through").desc()).first()
    stored = StructType([*schema, StructField(BATCH, LongType())])
    changes = spark.read.schema(stored).parquet(f"{folder}/changes").filter(F.col(BATCH) > (last["through"] if last else -1))
    through = changes.agg(F.max(BATCH)).first()[0]
    if through is not None:
        merged = changes.unionByName(spark.read.schema(stored).parquet(f"{folder}/merged/{last['folder']}")) if last else changes
        merged = latest_by(merged, keys, version)
        name = uuid.uuid4().hex
        if partition_by:
            # With a number given, small partitions aren't merged again: one task would write all folders.
            merged = merged.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *partition_by)
        merged.write.partitionBy(*partition_by).parquet(f"{folder}/merged/{name}")
        spark.createDataFrame([(through, name)], _PUBLISHED).coalesce(1).write.mode("append").parquet(f"{folder}/published")
    elif last:
        name = last["folder"]
    else:
        return changes.select(schema.names)
    return spark.read.schema(stored).parquet(f"{folder}/merged/{name}").select(schema.names)

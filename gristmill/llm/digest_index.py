"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text seen so far: the SHA-256
of the text and the id of the document that stays.  It is bucketed and sorted
by digest.  New documents are digested, met with the index by a sort-merge
anti-join that moves only the new side, and what is new is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.storage import stored
from gristmill.sources.tables import table_path


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, 32 bytes; NULL counts as empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def open_index(spark: SparkSession, table: str, buckets: int = 64, path: str | None = None) -> str:
    """Create the index ``table``, or open the one stored at ``path``; returns its name.

    ``buckets`` is fixed for the life of the index: choose it so that one
    bucket of the expected number of texts (about 50 bytes each) fits a task.
    """
    where = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS{where}")
    return table


def append_new(spark: SparkSession, table: str, digests: DataFrame) -> None:
    """Add the texts that the index lacks; of equal new texts the largest ``doc_id`` stays.

    ``digests`` has ``doc_id`` and ``digest``.  Texts that the index has keep
    their entry, so a load that was broken off can be run again.
    """
    fresh = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
    fresh = fresh.join(spark.table(table).hint("merge"), "digest", "left_anti")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {table}").filter("col_name = 'Num Buckets'").first()["data_type"])
    # One task writes one bucket, instead of each task a file for every bucket.
    fresh.repartition(buckets, "digest").select("digest", "keep_id").write.insertInto(table)


def decisions(spark: SparkSession, table: str, digests: DataFrame) -> DataFrame:
    """For each row of ``digests``: the document that stays for its text, and how many rows share it."""
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    # Written out, the groups are a plain input of the last join, whose hot digests Spark can then split.
    groups = stored(sizes.join(spark.table(table), "digest"), "text-groups")
    return (digests.join(groups, "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of the ``documents`` table stay when equal texts are reduced to one.

    The newer half of the ids is loaded first and the older half after it, so
    the index meets documents it knows, and the largest id of equal texts
    stays.  Rows without an id come last and stay only if nothing else has
    their text.  Returns one row per input row.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "text-digests")
    ends = digests.agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).first()
    table = open_index(spark, f"text_digests_{uuid.uuid4().hex}", max(8, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    newer = F.coalesce(F.col("doc_id") > ((ends["lo"] or 0) + (ends["hi"] or 0)) // 2, F.lit(False))
    append_new(spark, table, digests.filter(newer))
    append_new(spark, table, digests.filter(~newer))
    return decisions(spark, table, digests)

"""Streaming jobs over the rental feed, the report pulls and the station readings.

Each job reads its table's files as a stream with the declared schema,
processes everything available (``availableNow``), and publishes a table; the
checkpoint folder lets a stopped job resume without losing or repeating
rows.  No watermark is set: every row counts however late it arrives.  What
must be known of each row for that rests in stored changes, not in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gristmill.functions.dates import parse_date, parse_timestamp
from gristmill.operators.changes import latest_by
from gristmill.session import run_folder
from gristmill.sources.schemas import RENTAL
from gristmill.sources.tables import read_table, stream_table
from gristmill.streaming.upsert import BATCH, append_changes, open_table, publish


def _merged(changes: DataFrame, out_dir: str, schema: StructType, keys: Sequence[str], version: str | None = None,
            partition_by: Sequence[str] = (), state_partitions: int | None = None) -> DataFrame:
    """Take in all changes available and return the table that they make.

    A new query's stateful operators get ``state_partitions`` partitions
    (default: the cluster's parallelism, one per core); the number is stored
    in the checkpoint, so a restarted query keeps its original layout.
    """
    spark, table = changes.sparkSession, f"{out_dir}/table"
    open_table(spark, table, schema)
    writer = (changes.writeStream.outputMode("update").trigger(availableNow=True)
              .option("checkpointLocation", f"{out_dir}/checkpoint")
              .foreachBatch(lambda batch, batch_id: append_changes(batch, batch_id, table, keys, version)))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    return publish(spark, table, schema, keys, *([version] if version else []), partition_by=partition_by)


def _first_seen(feed: DataFrame, out_dir: str, key: str) -> tuple[DataFrame, int]:
    """Take in all rows available; returns the first row that ever came with each ``key``, and the last batch's number.

    Batches are stored as they come and copies fold away on reading, so no
    state grows with the keys.
    """
    spark, folder, schema = feed.sparkSession, f"{out_dir}/seen", feed.schema
    open_table(spark, folder, schema)
    query = (feed.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{folder}/checkpoint")
             .foreachBatch(lambda batch, batch_id: append_changes(batch, batch_id, folder, [key])).start())
    query.awaitTermination()
    seen = spark.read.schema(StructType([*schema, StructField(BATCH, LongType())])).parquet(f"{folder}/changes")
    last = seen.agg(F.max(BATCH)).first()[0]
    first = latest_by(seen.withColumn(BATCH, -F.col(BATCH)), [key], BATCH)
    return first.drop(BATCH), -1 if last is None else last


def _counted(counts: DataFrame, through: int, out_dir: str, keys: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish counts of all rows up to batch ``through`` and return the table."""
    spark, table, schema = counts.sparkSession, f"{out_dir}/counts", counts.schema
    open_table(spark, table, schema)
    append_changes(counts, through, table, keys)
    return publish(spark, table, schema, keys, partition_by=partition_by)


def rental_current_state(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         files_per_batch: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Fold the rental change feed into a current-rentals table keyed by rental_id.

    Each micro-batch drops re-delivered copies and keeps the latest version per
    rental; a late older version never replaces a newer one.
    """
    feed = stream_table(spark, data_dir, "rental", files_per_batch)
    return _merged(feed, out_dir or run_folder(spark, "rental_current_state"), RENTAL, ["rental_id"], "updated_at",
                   state_partitions=state_partitions)


def rental_daily_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Streaming count of distinct new rentals per rental day and film category.

    Rentals are de-duplicated by rental_id across batches (copies and later
    versions add nothing), joined to the static catalogue, and counted.  The
    published table is partitioned by day.
    """
    film = read_table(spark, data_dir, "film").select("film_id", "category")
    feed = stream_table(spark, data_dir, "rental", files_per_batch).select("rental_id", "film_id", "rental_date")
    out_dir = out_dir or run_folder(spark, "rental_daily_stream")
    first_seen, through = _first_seen(feed, out_dir, "rental_id")
    counts = first_seen.join(film, "film_id").groupBy(F.to_date("rental_date").alias("rental_day"), "category").agg(
        F.count(F.lit(1)).alias("rentals"))
    return _counted(counts, through, out_dir, ["rental_day", "category"], partition_by=["rental_day"])


def report_stream_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Streaming daily count of newly received reports; a report pulled again
    later is not counted twice."""
    pulls = stream_table(spark, data_dir, "adverse_report", files_per_batch)
    days = pulls.select("report_number", parse_date(F.col("date_created")).alias("day")).filter(F.col("day").isNotNull())
    out_dir = out_dir or run_folder(spark, "report_stream_daily")
    first_seen, through = _first_seen(days, out_dir, "report_number")
    return _counted(first_seen.groupBy("day").agg(F.count(F.lit(1)).alias("reports")), through, out_dir, ["day"])


def station_daily_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None,
                         state_partitions: int | None = None) -> DataFrame:
    """Streaming daily reading count and mean Kelvin temperature per station."""
    feed = stream_table(spark, data_dir, "temp_reading", files_per_batch)
    daily = feed.groupBy("station_id", F.to_date(parse_timestamp(F.col("reading_time"))).alias("day")).agg(
        F.count("temp_k").alias("readings"), F.avg("temp_k").alias("mean_k"))
    schema = StructType().add("station_id", "long").add("day", "date").add("readings", "long").add("mean_k", "double")
    return _merged(daily, out_dir or run_folder(spark, "station_daily_stream"), schema, ["station_id", "day"],
                   state_partitions=state_partitions)


RENTAL_DAILY_STREAM_SQL = """
SELECT rental_day, category, count(*)::BIGINT AS rentals FROM (
  SELECT DISTINCT ON (r.rental_id) r.rental_id, CAST(r.rental_date AS DATE) AS rental_day, f.category
  FROM rental r JOIN film f ON f.film_id = r.film_id
) GROUP BY rental_day, category
"""

STATION_DAILY_STREAM_SQL = """
SELECT station_id, CAST(strptime(reading_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, count(temp_k)::BIGINT AS readings,
  avg(temp_k) AS mean_k FROM temp_reading GROUP BY 1, 2
"""

"""Game-store purchase reports: buyers, segments, age bands and top items.

A player is identified by screen name (``sn``).  Segment reports count
distinct players by de-duplicating (segment, player) pairs before counting,
which spreads a heavy segment across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.functions.text import format_currency
from gristmill.operators.aggregate import distinct_pairs_count, rank_quantiles, total_per_entity, with_share
from gristmill.operators.joins import join_null_safe
from gristmill.operators.features import band, band_table
from gristmill.operators.order import top_k
from gristmill.session import run_folder
from gristmill.sources.files import read_csv, write_csv
from gristmill.sources.schemas import GAME_PURCHASE
from gristmill.sources.tables import read_table

# Right-closed age-band edges and their labels: (0, 9] is "<10", (9, 14] is "10-14", ...
AGE_EDGES = [0, 9, 14, 19, 24, 29, 34, 39, 100]
AGE_LABELS = ["<10", "10-14", "15-19", "20-24", "25-29", "30-34", "35-39", "40+"]


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_purchase")


def buyer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct players (screen names compared exactly)."""
    return _purchases(spark, data_dir).agg(F.count_distinct("sn").alias("total_players"))


def purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-wide summary: distinct items, mean price, purchases and revenue,
    with the money figures also as currency text."""
    p = _purchases(spark, data_dir)
    out = p.agg(
        F.count_distinct("item_id").alias("unique_items"),
        F.avg("price").alias("average_price"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum("price").alias("total_revenue"),
    )
    return out.withColumns({
        "average_price_text": format_currency(F.col("average_price")),
        "total_revenue_text": format_currency(F.col("total_revenue")),
    })


def buyers_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per gender (a player is a distinct (sn, gender) pair) and their
    percentage of all players."""
    counts = distinct_pairs_count(_purchases(spark, data_dir), ["gender"], "sn", "total_count")
    return with_share(counts, "total_count", "percentage_of_players").orderBy(
        F.col("total_count").desc(), "gender"
    )


def purchases_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase count, mean price, total value and total per player, per gender."""
    p = _purchases(spark, data_dir)
    stats = p.groupBy("gender").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.avg("price").alias("avg_purchase_price"),
        F.sum("price").alias("total_purchase_value"),
    )
    players = distinct_pairs_count(p, ["gender"], "sn", "_players")
    out = stats.join(players, "gender", "left")
    return out.select(
        "gender", "purchase_count", "avg_purchase_price", "total_purchase_value",
        total_per_entity(F.col("total_purchase_value"), F.col("_players")).alias("avg_total_per_person"),
    )


def _with_age_band(df: DataFrame) -> DataFrame:
    return df.withColumn("age_range", band(F.col("age"), AGE_EDGES, AGE_LABELS))


def buyers_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players (distinct (sn, age) pairs) in eight fixed age bands with their
    percentage; every band is listed, empty ones with 0."""
    p = _with_age_band(_purchases(spark, data_dir)).filter(F.col("age_range").isNotNull())
    players = p.select("age_range", "sn", "age").distinct().groupBy("age_range").agg(F.count(F.lit(1)).alias("n"))
    bands = band_table(spark, AGE_LABELS, "age_range", "band_order")
    # The band table is an eight-row literal, so broadcasting it is bounded.
    out = F.broadcast(bands).join(players, "age_range", "left").select(
        "age_range", "band_order", F.coalesce("n", F.lit(0)).cast("long").alias("total_count")
    )
    return with_share(out, "total_count", "percentage_of_players").orderBy("band_order")


def purchases_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase count, mean price, total value and total per player in each of
    the eight age bands, every band listed."""
    p = _with_age_band(_purchases(spark, data_dir)).filter(F.col("age_range").isNotNull())
    stats = p.groupBy("age_range").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.avg("price").alias("avg_purchase_price"),
        F.sum("price").alias("total_purchase_value"),
    )
    players = distinct_pairs_count(p, ["age_range"], "sn", "_players")
    bands = band_table(spark, AGE_LABELS, "age_range", "band_order")
    out = F.broadcast(bands).join(stats, "age_range", "left").join(players, "age_range", "left")
    return out.select(
        "age_range", "band_order",
        F.coalesce("purchase_count", F.lit(0)).cast("long").alias("purchase_count"),
        "avg_purchase_price",
        F.coalesce("total_purchase_value", F.lit(0.0)).alias("total_purchase_value"),
        total_per_entity(F.col("total_purchase_value"), F.col("_players")).alias("avg_total_per_person"),
    ).orderBy("band_order")


def top_spenders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` players with the largest total purchase value (ties by sn)."""
    per_player = _purchases(spark, data_dir).groupBy("sn").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.avg("price").alias("avg_purchase_price"),
        F.sum("price").alias("total_purchase_value"),
    )
    top = top_k(per_player, [F.col("total_purchase_value").desc(), F.col("sn").asc()], k)
    return top.select("rank", "sn", "purchase_count", "avg_purchase_price", "total_purchase_value")


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (item_id, item_name): purchases, median price, count times median
    price, and the true revenue.

    The median is exact and found by ranking prices within each item, so an
    item with a large share of purchases spans several tasks.
    """
    p = _purchases(spark, data_dir)
    keys = ["item_id", "item_name"]
    per_item = p.groupBy(*keys).agg(F.count(F.lit(1)).alias("purchase_count"), F.sum("price").alias("revenue"))
    medians = rank_quantiles(p, ["price"], [0.5], keys).select(*keys, F.col("q0").alias("item_price"))
    out = join_null_safe(per_item, medians, keys, "left")
    return out.withColumn("total_purchase_value", F.col("purchase_count") * F.col("item_price"))


def _ranked_items(spark: SparkSession, data_dir: str, by: str, k: int) -> DataFrame:
    order = [F.col(by).desc(), F.col("item_id").asc(), F.col("item_name").asc()]
    top = top_k(item_stats(spark, data_dir), order, k)
    return top.select("rank", "item_id", "item_name", "purchase_count", "item_price", "total_purchase_value", "revenue")


def popular_items(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most purchased items with median price, count-times-median value and revenue."""
    return _ranked_items(spark, data_dir, "purchase_count", k)


def profitable_items(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` items with the largest count-times-median purchase value."""
    return _ranked_items(spark, data_dir, "total_purchase_value", k)


def purchases_csv_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export purchases as a headed CSV folder and read it back with the declared schema."""
    path = path or run_folder(spark, "purchases_csv")
    write_csv(_purchases(spark, data_dir), path)
    return read_csv(spark, path, GAME_PURCHASE)


BUYER_COUNT_SQL = "SELECT count(DISTINCT sn)::BIGINT AS total_players FROM game_purchase"

PURCHASE_TOTALS_SQL = """
SELECT unique_items, average_price, purchases, total_revenue,
  '$' || format('{:,.2f}', round(average_price::DECIMAL(38,10), 2)) AS average_price_text,
  '$' || format('{:,.2f}', round(total_revenue::DECIMAL(38,10), 2)) AS total_revenue_text
FROM (SELECT count(DISTINCT item_id)::BIGINT AS unique_items, avg(price) AS average_price,
             count(*)::BIGINT AS purchases, sum(price) AS total_revenue FROM game_purchase)
"""

BUYERS_BY_GENDER_SQL = """
WITH c AS (SELECT gender, count(*)::BIGINT AS total_count FROM (SELECT DISTINCT sn, gender FROM game_purchase) GROUP BY gender)
SELECT gender, total_count,
  (floor((total_count * 20000 + (SELECT sum(total_count) FROM c)) / (2 * (SELECT sum(total_count) FROM c)))::BIGINT)::DOUBLE / 100.0
    AS percentage_of_players
FROM c
"""

PURCHASES_BY_GENDER_SQL = """
SELECT gender, count(*)::BIGINT AS purchase_count, avg(price) AS avg_purchase_price,
  sum(price) AS total_purchase_value, sum(price) / count(DISTINCT sn) AS avg_total_per_person
FROM game_purchase GROUP BY gender
"""

_AGE_BANDS_SQL = """
bands(age_range, band_order, lo, hi) AS (VALUES ('<10', 1, 0, 9), ('10-14', 2, 9, 14), ('15-19', 3, 14, 19),
  ('20-24', 4, 19, 24), ('25-29', 5, 24, 29), ('30-34', 6, 29, 34), ('35-39', 7, 34, 39), ('40+', 8, 39, 100))
"""

BUYERS_BY_AGE_SQL = f"""
WITH {_AGE_BANDS_SQL},
players AS (SELECT DISTINCT sn, age FROM game_purchase),
c AS (SELECT b.age_range, b.band_order, count(p.sn)::BIGINT AS total_count
      FROM bands b LEFT JOIN players p ON p.age > b.lo AND p.age <= b.hi GROUP BY b.age_range, b.band_order)
SELECT age_range, band_order::INTEGER AS band_order, total_count,
  CASE WHEN (SELECT sum(total_count) FROM c) > 0 THEN
  (floor((total_count * 20000 + (SELECT sum(total_count) FROM c)) / (2 * (SELECT sum(total_count) FROM c)))::BIGINT)::DOUBLE / 100.0
  END AS percentage_of_players
FROM c
"""

PURCHASES_BY_AGE_SQL = f"""
WITH {_AGE_BANDS_SQL}
SELECT b.age_range, b.band_order::INTEGER AS band_order, count(p.purchase_id)::BIGINT AS purchase_count,
  avg(p.price) AS avg_purchase_price, coalesce(sum(p.price), 0.0) AS total_purchase_value,
  sum(p.price) / nullif(count(DISTINCT p.sn), 0) AS avg_total_per_person
FROM bands b LEFT JOIN game_purchase p ON p.age > b.lo AND p.age <= b.hi
GROUP BY b.age_range, b.band_order
"""

TOP_SPENDERS_SQL = """
SELECT (row_number() OVER (ORDER BY total_purchase_value DESC, sn))::INTEGER AS rank, *
FROM (SELECT sn, count(*)::BIGINT AS purchase_count, avg(price) AS avg_purchase_price,
             sum(price) AS total_purchase_value FROM game_purchase GROUP BY sn)
QUALIFY rank <= 5
"""

_ITEM_STATS_SQL = """
SELECT item_id, item_name, count(*)::BIGINT AS purchase_count, median(price) AS item_price,
  count(*) * median(price) AS total_purchase_value, sum(price) AS revenue
FROM game_purchase GROUP BY item_id, item_name
"""

POPULAR_ITEMS_SQL = f"""
SELECT (row_number() OVER (ORDER BY purchase_count DESC, item_id, item_name))::INTEGER AS rank, *
FROM ({_ITEM_STATS_SQL}) QUALIFY rank <= 5
"""

PROFITABLE_ITEMS_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_purchase_value DESC, item_id, item_name))::INTEGER AS rank, *
FROM ({_ITEM_STATS_SQL}) QUALIFY rank <= 5
"""

PURCHASES_CSV_ROUND_TRIP_SQL = "SELECT * FROM game_purchase"

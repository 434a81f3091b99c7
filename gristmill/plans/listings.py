"""Lodging-listing profiles: summaries, dispersion, histograms, box figures,
segment probabilities and a dataset split by room type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.operators.aggregate import category_distribution, describe, dispersion, proportion
from gristmill.operators.distribution import box_stats, histogram
from gristmill.operators.joins import join_null_safe
from gristmill.session import run_folder
from gristmill.sources.files import read_key, split_by_key
from gristmill.sources.schemas import LISTING
from gristmill.sources.tables import read_table

# Numeric listing measures summarised by the profile reports.
DESCRIBED = [
    "price", "minimum_nights", "number_of_reviews", "reviews_per_month",
    "calculated_host_listings_count", "availability_365", "latitude", "longitude",
]
# Every numeric listing column, for the dispersion report.
NUMERIC = [
    "id", "host_id", "latitude", "longitude", "price", "minimum_nights", "number_of_reviews",
    "reviews_per_month", "calculated_host_listings_count", "availability_365",
]


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing")


def _segments(price_cut: float) -> dict:
    return {"all": F.lit(True), "under_50" if price_cut == 50 else f"under_{price_cut:g}": F.col("price") < price_cut}


def listing_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each measure."""
    return describe(_listing(spark, data_dir), DESCRIBED)


def listing_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance and standard deviation of every numeric column, one pass."""
    return dispersion(_listing(spark, data_dir), NUMERIC)


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 220) -> DataFrame:
    """Equal-width price histogram from the minimum to the maximum price."""
    return histogram(_listing(spark, data_dir), "price", bins, "listings")


def price_box_stats(spark: SparkSession, data_dir: str, price_cut: float = 50) -> DataFrame:
    """Box-plot figures of price for all listings and for those under the cut."""
    return box_stats(_listing(spark, data_dir), "price", _segments(price_cut))


def room_type_distribution(spark: SparkSession, data_dir: str, price_cut: float = 50) -> DataFrame:
    """Probability of each room type, overall and among listings under the cut."""
    out = category_distribution(_listing(spark, data_dir), "room_type", _segments(price_cut))
    return out.select("segment", "room_type", F.col("n").alias("listings"), "probability")


def under_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of priced listings under 50 and share available at most 360 days."""
    return proportion(_listing(spark, data_dir), {
        "price_under_50": ("price", F.col("price") < 50),
        "availability_at_most_360": ("availability_365", F.col("availability_365") <= 360),
    })


def listing_room_partitions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write listings as one folder per room type and read the whole dataset back.

    Writing again replaces the previous output; one room type's folder can be
    read on its own (see :func:`listings_of_room_type`).
    """
    path = path or run_folder(spark, "listing_rooms")
    split_by_key(_listing(spark, data_dir), "room_type", path, mode="overwrite")
    return spark.read.parquet(path).select(*LISTING.fieldNames())


def listings_of_room_type(spark: SparkSession, path: str, room_type: str | None) -> DataFrame:
    """The listings of one room type from a dataset written by :func:`listing_room_partitions`."""
    return read_key(spark, path, "room_type", room_type).select(*LISTING.fieldNames())


def listing_profile(spark: SparkSession, data_dir: str, price_cut: float = 50) -> DataFrame:
    """Listing overview as one long table ``(section, segment, key, metric, value)``:
    summaries, box figures and room-type probabilities for all listings and for
    those under the price cut, plus the availability and price shares."""
    listing = _listing(spark, data_dir)
    segs = _segments(price_cut)
    figs = ["n", "mean", "std", "min", "q1", "median", "q3", "max"]
    # Every segment's rows are stacked under a segment key, so one pass summarises all segments.
    stacked = listing.select(F.explode(F.array(*[F.when(p, F.lit(n)) for n, p in segs.items()])).alias("segment"), "*")
    stacked = stacked.filter(F.col("segment").isNotNull())
    d = describe(stacked, ["price", "number_of_reviews", "reviews_per_month", "availability_365"], keys=["segment"])
    parts = [d.select(
        F.lit("describe").alias("section"), "segment", F.col("measure").alias("key"),
        F.explode(F.map_from_arrays(F.array(*[F.lit(m) for m in figs]), F.array(*[F.col(m).cast("double") for m in figs]))).alias("metric", "value"),
    )]
    box = box_stats(listing, "price", segs)
    box_figs = ["n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"]
    parts.append(box.select(
        F.lit("price_box").alias("section"), "segment", F.lit("price").alias("key"),
        F.explode(F.map_from_arrays(F.array(*[F.lit(m) for m in box_figs]), F.array(*[F.col(m).cast("double") for m in box_figs]))).alias("metric", "value"),
    ))
    rooms = category_distribution(listing, "room_type", segs)
    parts.append(rooms.select(F.lit("room_type").alias("section"), "segment", F.col("room_type").alias("key"),
                              F.lit("probability").alias("metric"), F.col("probability").alias("value")))
    shares = under_price_profile(spark, data_dir)
    parts.append(shares.select(F.lit("share").alias("section"), F.lit("all").alias("segment"), F.col("measure").alias("key"),
                               F.lit("proportion").alias("metric"), F.col("proportion").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _describe_sql(cols: list[str]) -> str:
    parts = [
        f"""SELECT '{c}' AS measure, count({c})::BIGINT AS n, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std,
  min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.5) AS median,
  quantile_cont({c}::DOUBLE, 0.75) AS q3, max({c})::DOUBLE AS max FROM listing"""
        for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


def _dispersion_sql(cols: list[str]) -> str:
    parts = [
        f"SELECT '{c}' AS measure, count({c})::BIGINT AS n, var_samp({c}::DOUBLE) AS variance, stddev_samp({c}::DOUBLE) AS std_dev FROM listing"
        for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


LISTING_DESCRIBE_SQL = _describe_sql(DESCRIBED)
LISTING_DISPERSION_SQL = _dispersion_sql(NUMERIC)

PRICE_HISTOGRAM_SQL = """
WITH v AS (SELECT price FROM listing WHERE price IS NOT NULL),
b AS (SELECT CASE WHEN min(price) = max(price) THEN min(price) - 0.5 ELSE min(price) END AS lo,
             CASE WHEN min(price) = max(price) THEN max(price) + 0.5 ELSE max(price) END AS hi FROM v HAVING count(*) > 0),
w AS (SELECT lo, (hi - lo) / 220 AS width FROM b),
c AS (SELECT least(greatest(floor((v.price - w.lo) / w.width)::INTEGER + 1, 1), 220) AS bin, count(*) AS n FROM v, w GROUP BY 1)
SELECT g.bin::INTEGER AS bin, w.lo + (g.bin - 1) * w.width AS lo, w.lo + g.bin * w.width AS hi, coalesce(c.n, 0)::BIGINT AS listings
FROM w, (SELECT unnest(range(1, 221)) AS bin) g LEFT JOIN c ON c.bin = g.bin
"""

PRICE_BOX_STATS_SQL = """
WITH v AS (SELECT 'all' AS segment, price FROM listing WHERE price IS NOT NULL
           UNION ALL SELECT 'under_50', price FROM listing WHERE price < 50),
q AS (SELECT segment, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM v GROUP BY segment),
s AS (SELECT * FROM (VALUES ('all'), ('under_50')) t(segment))
SELECT s.segment, coalesce(q.n, 0)::BIGINT AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  (SELECT min(price) FROM v WHERE v.segment = s.segment AND price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  (SELECT max(price) FROM v WHERE v.segment = s.segment AND price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  CASE WHEN q.n > 0 THEN (SELECT count(*) FROM v WHERE v.segment = s.segment
       AND (price < q.q1 - 1.5 * (q.q3 - q.q1) OR price > q.q3 + 1.5 * (q.q3 - q.q1))) END::BIGINT AS outliers
FROM s LEFT JOIN q ON q.segment = s.segment
"""

ROOM_TYPE_DISTRIBUTION_SQL = """
WITH v AS (SELECT 'all' AS segment, room_type FROM listing
           UNION ALL SELECT 'under_50', room_type FROM listing WHERE price < 50)
SELECT segment, room_type, count(*)::BIGINT AS listings,
  count(*) / sum(count(*)) OVER (PARTITION BY segment) AS probability
FROM v GROUP BY segment, room_type
"""

UNDER_PRICE_PROFILE_SQL = """
SELECT 'price_under_50' AS measure, count(*) FILTER (WHERE price < 50)::BIGINT AS matches, count(price)::BIGINT AS total,
  CASE WHEN count(price) > 0 THEN count(*) FILTER (WHERE price < 50) / count(price) END AS proportion FROM listing
UNION ALL
SELECT 'availability_at_most_360', count(*) FILTER (WHERE availability_365 <= 360)::BIGINT, count(availability_365)::BIGINT,
  CASE WHEN count(availability_365) > 0 THEN count(*) FILTER (WHERE availability_365 <= 360) / count(availability_365) END
FROM listing
"""

LISTING_ROOM_PARTITIONS_SQL = "SELECT * FROM listing"


def price_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price count, mean, sample deviation, min, quartiles and max per room type."""
    return describe(_listing(spark, data_dir), ["price"], keys=["room_type"]).drop("measure")


PRICE_BY_ROOM_TYPE_SQL = """
SELECT room_type, count(price)::BIGINT AS n, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min,
  quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3, max(price) AS max
FROM listing GROUP BY room_type
"""


def listing_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price beside the median price of its room type in its neighbourhood.

    ``ratio`` is below 1 for listings cheaper than usual.  A listing without a
    price has no ratio, but still gets the usual price of its kind.
    """
    kind = ["neighbourhood", "room_type"]
    rows = _listing(spark, data_dir).select("id", "price", *kind)
    usual = describe(rows, ["price"], keys=kind).select(*kind, F.col("n").alias("comparables"), F.col("median").alias("usual_price"))
    return join_null_safe(rows, usual, kind).select("id", "price", "comparables", "usual_price", F.try_divide("price", "usual_price").alias("ratio"))


LISTING_PRICE_COMPARISON_SQL = """
SELECT id, price, count(price) OVER k AS comparables, median(price) OVER k AS usual_price, price / nullif(median(price) OVER k, 0) AS ratio
FROM listing WINDOW k AS (PARTITION BY neighbourhood, room_type)
"""

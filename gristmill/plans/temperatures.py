"""Station temperature series: unit conversion, gap filling, per-station
ranges, day-of-year extremes and seasonal cross-overs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.functions.arrays import matrix_elementwise, matrix_row_dot, matrix_select
from gristmill.functions.dates import day_of_year, parse_timestamp
from gristmill.functions.numbers import celsius_from_fahrenheit, fahrenheit_from_kelvin
from gristmill.operators.ranges import join_opposed
from gristmill.operators.window import interpolate
from gristmill.sources.tables import read_table

SUMMER_MONTHS = [6, 7, 8]
WINTER_MONTHS = [12, 1, 2]


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with ``reading_time`` parsed and Fahrenheit added."""
    df = read_table(spark, data_dir, "temp_reading")
    return df.select(
        "station_id", "city", parse_timestamp(F.col("reading_time")).alias("reading_time"), "temp_k",
        fahrenheit_from_kelvin(F.col("temp_k")).alias("temp_f"),
    )


def temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fahrenheit and Celsius per reading, gaps filled linearly by row position
    within each station; leading and trailing gaps stay empty."""
    r = readings(spark, data_dir)
    filled = interpolate(r, "station_id", "reading_time", "temp_f", "_f")
    return filled.select(
        "station_id", "reading_time", F.col("_f").alias("temp_f"), celsius_from_fahrenheit(F.col("_f")).alias("temp_c"),
        (F.col("temp_k").isNull() & F.col("_f").isNotNull()).alias("filled"),
    )


def station_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: readings, minimum, maximum, spread and mean in Fahrenheit."""
    r = readings(spark, data_dir)
    out = r.groupBy("station_id").agg(
        F.min("city").alias("city"), F.count("temp_f").alias("readings"),
        F.min("temp_f").alias("min_f"), F.max("temp_f").alias("max_f"), F.avg("temp_f").alias("mean_f"),
    )
    return out.select("station_id", "city", "readings", "min_f", "max_f",
                      (F.col("max_f") - F.col("min_f")).alias("spread_f"), "mean_f")


def day_of_year_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest Fahrenheit temperature per station and day of year, years pooled."""
    r = readings(spark, data_dir).filter(F.col("temp_f").isNotNull())
    return r.groupBy("station_id", day_of_year(F.col("reading_time")).alias("day_of_year")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("temp_f").alias("min_f"), F.max("temp_f").alias("max_f"))


def seasonal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: mean Kelvin temperature in summer and in winter, years pooled."""
    r = read_table(spark, data_dir, "temp_reading").select(
        "station_id", "temp_k", F.month(parse_timestamp(F.col("reading_time"))).alias("_m"))
    return r.groupBy("station_id").agg(
        F.avg(F.when(F.col("_m").isin(SUMMER_MONTHS), F.col("temp_k"))).alias("summer_mean"),
        F.avg(F.when(F.col("_m").isin(WINTER_MONTHS), F.col("temp_k"))).alias("winter_mean"),
    )


def seasonal_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station pairs (a, b) where a is warmer than b in summer but colder in winter."""
    pairs = join_opposed(seasonal_means(spark, data_dir), "station_id", more="summer_mean", less="winter_mean")
    return pairs.select(*[F.col(f"{c}{long}_{s}").alias(f"{c}_{s}") for c, long in (("station", "_id"), ("summer", "_mean"), ("winter", "_mean")) for s in "ab"])


def climate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted, gap-filled series summarised per station as one long table
    ``(station_id, section, metric, value)``: range figures of the raw and the
    gap-filled series, filled and still-missing counts, seasonal means, and the
    day-of-year extremes of the coldest and warmest days."""
    filled = temperature_gap_fill(spark, data_dir)
    fill_stats = filled.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("double").alias("rows"), F.count_if("filled").cast("double").alias("filled"),
        F.count_if(F.col("temp_f").isNull()).cast("double").alias("still_missing"),
        F.min("temp_f").alias("filled_min_f"), F.max("temp_f").alias("filled_max_f"), F.avg("temp_f").alias("filled_mean_f"),
    )
    ranges = station_range_profile(spark, data_dir).drop("city")
    seasons = seasonal_means(spark, data_dir)
    extremes = day_of_year_extremes(spark, data_dir).groupBy("station_id").agg(
        F.min_by("day_of_year", F.struct("min_f", "day_of_year")).cast("double").alias("coldest_day"),
        F.max_by("day_of_year", F.struct("max_f", F.col("day_of_year") * -1)).cast("double").alias("warmest_day"),
    )
    wide = fill_stats.join(ranges, "station_id", "full").join(seasons, "station_id", "full").join(extremes, "station_id", "full")
    sections = {
        "gap_fill": ["rows", "filled", "still_missing", "filled_min_f", "filled_max_f", "filled_mean_f"],
        "range": ["readings", "min_f", "max_f", "spread_f", "mean_f"],
        "season": ["summer_mean", "winter_mean"],
        "day_of_year": ["coldest_day", "warmest_day"],
    }
    entries = [
        F.struct(F.lit(sec).alias("section"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for sec, ms in sections.items() for m in ms
    ]
    return wide.select("station_id", F.explode(F.array(*entries)).alias("_e")).select("station_id", "_e.*")


def year_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month of a station's year was from usual there, and which other year deviated most alike.

    A station's readings form a matrix with a row per year and a column per
    month.  Usual is the mean of a column, each year weighing the same.  Years
    are alike by the dot product of their rows, in which unknown months are 0.
    """
    months = range(1, 13)
    r = readings(spark, data_dir).filter(F.col("temp_f").isNotNull())
    month = F.month("reading_time")
    sums = [F.sum(F.when(month == m, F.col("temp_f")).otherwise(0.0)) for m in months]
    counts = [F.count_if(month == m).cast("double") for m in months]
    years = r.groupBy("station_id", F.year("reading_time").alias("year")).agg(F.array(*sums).alias("sums"), F.array(*counts).alias("counts"))
    # A row per year of one station: some dozens, whatever the number of readings.
    matrix = years.groupBy("station_id").agg(F.sort_array(F.collect_list(F.struct("year", "sums", "counts"))).alias("_y"))
    # A month without readings divides by zero and is NULL.
    matrix = matrix.select("station_id", F.col("_y.year").alias("years"), matrix_elementwise(F.col("_y.sums"), F.col("_y.counts")).alias("means"))
    known = lambda m: F.filter(matrix_select("means", column=m), lambda x: x.isNotNull())
    mean = lambda xs: F.try_divide(F.aggregate(xs, F.lit(0.0), lambda total, x: total + x), F.size(xs))
    matrix = matrix.withColumn("usual", F.array(*[mean(known(m)) for m in range(12)]))
    matrix = matrix.withColumn("anomalies", F.transform("means", lambda row: F.zip_with(row, F.col("usual"), lambda x, u: x - u)))
    matrix = matrix.withColumn("deviations", F.transform("anomalies", lambda row: F.transform(row, lambda x: F.coalesce(x, F.lit(0.0)))))
    rows = matrix.select("station_id", "years", "anomalies", "deviations", F.posexplode("years").alias("at", "year"))
    others = F.sequence(F.lit(0), F.size("years") - 1)
    likeness = F.transform(others, lambda other: F.when(other != F.col("at"), matrix_row_dot(F.col("deviations"), F.col("at"), other)))
    rows = rows.withColumn("likeness", likeness).withColumn("most", F.array_max("likeness"))
    like = F.array_position(F.transform("likeness", lambda x: F.coalesce(x >= F.col("most") - 1e-9, F.lit(False))), True).cast("int") - 1
    rows = rows.withColumn("like", F.when(F.col("most").isNotNull(), like))
    return rows.select("station_id", "year", *[F.get(F.get("anomalies", F.col("at")), m - 1).alias(f"m{m:02}") for m in months],
                       F.get("years", F.col("like")).alias("like_year"), F.get("likeness", F.col("like")).alias("likeness"))


def temperature_rolling_mean(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Each station's mean temperature per day, and over the ``days`` calendar days that end with it.

    Every reading weighs the same.  Gaps inside a series are filled first; days
    without rows add nothing.
    """
    daily = temperature_gap_fill(spark, data_dir).groupBy("station_id", F.to_date("reading_time").alias("day")).agg(
        F.sum("temp_f").alias("_sum"), F.count("temp_f").alias("_n"))
    span = Window.partitionBy("station_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, Window.currentRow)
    rolling = daily.withColumns({"_all": F.sum("_sum").over(span), "readings": F.sum("_n").over(span)})
    return rolling.select("station_id", "day", F.try_divide("_sum", "_n").alias("day_mean_f"),
                          F.try_divide("_all", "readings").alias("rolling_mean_f"), "readings")


_READINGS_SQL = """
SELECT station_id, city, strptime(reading_time, '%Y-%m-%d %H:%M:%S') AS ts, temp_k, 1.8 * temp_k - 459.67 AS f FROM temp_reading
"""

TEMPERATURE_GAP_FILL_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS pos FROM ({_READINGS_SQL})),
q AS (SELECT *,
  last_value(CASE WHEN f IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
  last_value(f IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pf,
  first_value(CASE WHEN f IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np,
  first_value(f IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nf
  FROM p),
r AS (SELECT *, CASE WHEN f IS NOT NULL THEN f WHEN pp IS NOT NULL AND np IS NOT NULL THEN pf + (nf - pf) * (pos - pp) / (np - pp) END AS temp_f FROM q)
SELECT station_id, ts AS reading_time, temp_f, (temp_f - 32) * 5 / 9 AS temp_c, temp_k IS NULL AND temp_f IS NOT NULL AS filled FROM r
"""

STATION_RANGE_PROFILE_SQL = f"""
SELECT station_id, min(city) AS city, count(f)::BIGINT AS readings, min(f) AS min_f, max(f) AS max_f,
  max(f) - min(f) AS spread_f, avg(f) AS mean_f FROM ({_READINGS_SQL}) GROUP BY station_id
"""

DAY_OF_YEAR_EXTREMES_SQL = f"""
SELECT station_id, dayofyear(ts)::INTEGER AS day_of_year, count(*)::BIGINT AS readings, min(f) AS min_f, max(f) AS max_f
FROM ({_READINGS_SQL}) WHERE f IS NOT NULL GROUP BY 1, 2
"""

SEASONAL_CROSSOVERS_SQL = f"""
WITH s AS (SELECT station_id, avg(CASE WHEN month(ts) IN (6, 7, 8) THEN temp_k END) AS su,
                  avg(CASE WHEN month(ts) IN (12, 1, 2) THEN temp_k END) AS wi
           FROM ({_READINGS_SQL}) GROUP BY station_id HAVING su IS NOT NULL AND wi IS NOT NULL)
SELECT a.station_id AS station_a, b.station_id AS station_b, a.su AS summer_a, b.su AS summer_b, a.wi AS winter_a, b.wi AS winter_b
FROM s a JOIN s b ON a.su > b.su AND a.wi < b.wi
"""

YEAR_ANOMALIES_SQL = f"""
WITH c AS (SELECT station_id, year(ts) AS y, month(ts) AS m, avg(f) AS v FROM ({_READINGS_SQL}) WHERE f IS NOT NULL GROUP BY ALL),
a AS (SELECT station_id, y, m, v - avg(v) OVER (PARTITION BY station_id, m) AS d FROM c),
years AS (SELECT DISTINCT station_id, y FROM a),
l AS (SELECT p.station_id, p.y, q.y AS o, coalesce(sum(pa.d * qa.d), 0) AS likeness
      FROM years p JOIN years q ON p.station_id = q.station_id AND p.y <> q.y
      JOIN a pa ON pa.station_id = p.station_id AND pa.y = p.y
      LEFT JOIN a qa ON qa.station_id = q.station_id AND qa.y = q.y AND qa.m = pa.m GROUP BY ALL),
best AS (SELECT station_id, y, min(o) AS like_year, arg_min(likeness, o) AS likeness
         FROM (SELECT *, max(likeness) OVER (PARTITION BY station_id, y) AS most FROM l) WHERE likeness >= most - 1e-9 GROUP BY ALL)
SELECT a.station_id, a.y::INTEGER AS year, {", ".join(f"max(d) FILTER (m = {m}) AS m{m:02}" for m in range(1, 13))},
  any_value(like_year)::INTEGER AS like_year, any_value(likeness) AS likeness
FROM a LEFT JOIN best b ON a.station_id = b.station_id AND a.y = b.y GROUP BY a.station_id, a.y
"""

TEMPERATURE_ROLLING_MEAN_SQL = f"""
WITH d AS (SELECT station_id, reading_time::DATE AS day, sum(temp_f) AS s, count(temp_f) AS n FROM ({TEMPERATURE_GAP_FILL_SQL}) GROUP BY ALL),
r AS (SELECT *, sum(s) OVER w AS a, sum(n) OVER w AS readings FROM d
      WINDOW w AS (PARTITION BY station_id ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW))
SELECT station_id, day, s / nullif(n, 0) AS day_mean_f, a / nullif(readings, 0) AS rolling_mean_f, readings::BIGINT AS readings FROM r
"""

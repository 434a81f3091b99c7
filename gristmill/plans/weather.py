"""Stored weather-service replies: field extraction with whole-record
acceptance, nearest known city per requested point, and the latest
observation per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.operators.changes import latest_by
from gristmill.operators.ranges import join_nearest
from gristmill.session import run_folder
from gristmill.sources.documents import extract_json_fields
from gristmill.sources.files import write_csv
from gristmill.sources.tables import read_table

# The parts of a reply body that are read; "_corrupt" receives text that is not valid JSON.
REPLY_SCHEMA = (
    "coord struct<lon double, lat double>, main struct<temp_max double, humidity bigint>, "
    "clouds struct<all bigint>, wind struct<speed double>, name string, _corrupt string"
)
# Output column -> JSON path of the seven lifted fields.
REPLY_FIELDS = {
    "city": "name",
    "lat": "coord.lat",
    "lon": "coord.lon",
    "temp_max": "main.temp_max",
    "humidity": "main.humidity",
    "cloudiness": "clouds.all",
    "wind_speed": "wind.speed",
}
OBSERVATION_COLUMNS = ["city", "lat", "lon", "temp_max", "humidity", "cloudiness", "wind_speed"]


def extract_replies(replies: DataFrame) -> DataFrame:
    """One row per reply: ``accepted`` and the seven fields, all NULL when rejected.

    A reply is accepted when its status is 200, its body is valid JSON and
    every field is present; nothing partial is kept.
    """
    present, fields = extract_json_fields(F.col("body"), REPLY_SCHEMA, REPLY_FIELDS, corrupt_field="_corrupt")
    accepted = F.coalesce((F.col("status") == 200) & present, F.lit(False))
    return replies.select(
        "reply_id", accepted.alias("accepted"), *[F.when(accepted, c).alias(n) for n, c in fields.items()],
        *[c for c in replies.columns if c not in ("reply_id", "body")],
    )


def weather_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lift seven fields from every reply, accepting or rejecting whole records.

    Accepted observations are written as a headed CSV folder and rejected
    reply ids to a folder of their own.
    """
    out_dir = out_dir or run_folder(spark, "weather_extract")
    cols = ["reply_id", "accepted", *OBSERVATION_COLUMNS]
    # Parsed once into the shared checkpoint folder, then split into the two outputs.
    rows = extract_replies(read_table(spark, data_dir, "weather_reply")).select(*cols).checkpoint(eager=True)
    write_csv(rows.filter("accepted").select("reply_id", *OBSERVATION_COLUMNS), f"{out_dir}/accepted")
    rows.filter(~F.col("accepted")).select("reply_id").write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return rows.select(*cols)


def known_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (city, lat, lon) of accepted replies."""
    rows = extract_replies(read_table(spark, data_dir, "weather_reply"))
    return rows.filter("accepted").select("city", "lat", "lon").distinct()


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reply's requested point, the nearest city among accepted replies."""
    replies = read_table(spark, data_dir, "weather_reply").select(F.col("reply_id").alias("id"), "point_lat", "point_lon")
    out = join_nearest(replies, known_places(spark, data_dir))
    return out.withColumnRenamed("id", "reply_id")


def observations_by_latitude(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest accepted observation per distinct (city, lat, lon), written as a
    headed CSV folder for plotting against latitude."""
    rows = extract_replies(read_table(spark, data_dir, "weather_reply")).filter("accepted")
    latest = latest_by(rows.select("city", "lat", "lon", "fetched_at", "reply_id", "temp_max", "humidity", "cloudiness", "wind_speed"),
                       ["city", "lat", "lon"], ["fetched_at", "reply_id"])
    out = latest.select("city", "lat", "lon", "reply_id", "temp_max", "humidity", "cloudiness", "wind_speed").checkpoint(eager=True)
    write_csv(out, out_dir or run_folder(spark, "observations_by_latitude"))
    return out


_FIELDS_SQL = """
WITH v AS (SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS jb FROM weather_reply),
f AS (SELECT reply_id, point_lat, point_lon, fetched_at,
        json_extract_string(jb, '$.name') AS city,
        json_extract_string(jb, '$.coord.lat')::DOUBLE AS lat,
        json_extract_string(jb, '$.coord.lon')::DOUBLE AS lon,
        json_extract_string(jb, '$.main.temp_max')::DOUBLE AS temp_max,
        json_extract_string(jb, '$.main.humidity')::BIGINT AS humidity,
        json_extract_string(jb, '$.clouds.all')::BIGINT AS cloudiness,
        json_extract_string(jb, '$.wind.speed')::DOUBLE AS wind_speed FROM v),
g AS (SELECT *, coalesce(city IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND temp_max IS NOT NULL
        AND humidity IS NOT NULL AND cloudiness IS NOT NULL AND wind_speed IS NOT NULL, false) AS ok FROM f)
SELECT reply_id, ok AS accepted,
  CASE WHEN ok THEN city END AS city, CASE WHEN ok THEN lat END AS lat, CASE WHEN ok THEN lon END AS lon,
  CASE WHEN ok THEN temp_max END AS temp_max, CASE WHEN ok THEN humidity END AS humidity,
  CASE WHEN ok THEN cloudiness END AS cloudiness, CASE WHEN ok THEN wind_speed END AS wind_speed,
  point_lat, point_lon, fetched_at
FROM g
"""

WEATHER_EXTRACT_SQL = f"""
SELECT reply_id, accepted, city, lat, lon, temp_max, humidity, cloudiness, wind_speed FROM ({_FIELDS_SQL})
"""

NEAREST_PLACE_SQL = f"""
WITH places AS (SELECT DISTINCT city, lat, lon FROM ({_FIELDS_SQL}) WHERE accepted)
SELECT reply_id, city, lat, lon, distance FROM (
  SELECT r.reply_id, p.city, p.lat, p.lon,
    sqrt(pow(r.point_lat - p.lat, 2) + pow(r.point_lon - p.lon, 2)) AS distance,
    row_number() OVER (PARTITION BY r.reply_id ORDER BY sqrt(pow(r.point_lat - p.lat, 2) + pow(r.point_lon - p.lon, 2)), p.city, p.lat, p.lon) AS rn
  FROM weather_reply r, places p
) WHERE rn = 1
"""

OBSERVATIONS_BY_LATITUDE_SQL = f"""
SELECT city, lat, lon, reply_id, temp_max, humidity, cloudiness, wind_speed FROM ({_FIELDS_SQL}) WHERE accepted
QUALIFY row_number() OVER (PARTITION BY city, lat, lon ORDER BY fetched_at DESC, reply_id DESC) = 1
"""

"""Analyses of an event stream's free-form properties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.functions.arrays import clean_map_values
from gristmill.operators.joins import join_null_safe
from gristmill.sources.documents import is_json
from gristmill.sources.tables import read_table


def property_map(props: Column) -> Column:
    """The properties in a JSON object as a map from name to text.

    Only plain values are kept: JSON null, arrays and objects are left out.
    Text that isn't one valid JSON object gives NULL.
    """
    values = F.from_json(F.when(is_json(props), props), "map<string, variant>")
    plain = F.map_filter(values, lambda name, v: ~F.schema_of_variant(v).rlike("^(VOID|ARRAY|OBJECT)"))
    return F.transform_values(plain, lambda name, v: v.cast("string"))


def event_property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type and property: events that have it, their share of the type, and the range of its numbers.

    Brackets and white space around values are removed first, and values that
    are then empty don't count.
    """
    events = read_table(spark, data_dir, "events").select("event_type", "props")
    cleaned = clean_map_values(property_map(F.col("props")), "()")
    held = events.select("event_type", F.explode(cleaned).alias("property", "_v"))
    held = held.withColumn("_v", F.regexp_replace("_v", r"(?U)^\s+|\s+$", "")).filter("_v <> ''")
    number = F.when(F.col("_v").rlike(r"^-?[0-9]+(\.[0-9]+)?$"), F.col("_v").try_cast("double"))
    found = held.withColumn("_x", number).groupBy("event_type", "property").agg(
        F.count(F.lit(1)).alias("events"), F.count("_x").alias("numbers"),
        F.min("_x").alias("min_value"), F.avg("_x").alias("mean_value"), F.max("_x").alias("max_value"))
    types = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("_n"))
    return join_null_safe(found, types, ["event_type"]).select(
        "event_type", "property", "events", (F.col("events") / F.col("_n")).alias("share"), "numbers", "min_value", "mean_value", "max_value")


EVENT_PROPERTY_PROFILE_SQL = r"""
WITH p AS (SELECT event_type, props, unnest(json_keys(props)) AS property FROM events WHERE json_valid(props) AND json_type(props) = 'OBJECT'),
v AS (SELECT event_type, property, trim(translate(json_extract_string(props, '$."' || property || '"'), '()', '')) AS value
      FROM p WHERE json_type(props, '$."' || property || '"') NOT IN ('NULL', 'ARRAY', 'OBJECT')),
x AS (SELECT *, CASE WHEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN value::DOUBLE END AS x FROM v WHERE value <> ''),
t AS (SELECT event_type, count(*) AS n FROM events GROUP BY event_type)
SELECT x.event_type, property, count(*)::BIGINT AS events, count(*)::DOUBLE / any_value(n) AS share, count(x)::BIGINT AS numbers,
  min(x) AS min_value, avg(x) AS mean_value, max(x) AS max_value
FROM x JOIN t ON x.event_type IS NOT DISTINCT FROM t.event_type GROUP BY x.event_type, property
"""

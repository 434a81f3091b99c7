"""Ocean-bottle samples: profiling, cleaning, scaling, correlations and
temperature-on-salinity regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.functions.numbers import column_math, is_multiple, round_columns
from gristmill.operators.aggregate import null_profile
from gristmill.operators.distribution import correlation_matrix, scatter_grid, strength_band
from gristmill.operators.features import hash_split
from gristmill.operators.joins import join_lookup
from gristmill.operators.models import linear_fit, polynomial_fit, polynomial_value, zscore_columns
from gristmill.operators.order import slice_rows
from gristmill.operators.reshape import map_columns
from gristmill.sources.tables import read_table

# Measures kept by cleaning (sparse and derived measures are left out).
KEPT_MEASURES = [
    "depth_m", "r_pres", "r_temp", "r_salinity", "r_sigma", "r_sva", "r_o2", "r_sio3", "r_po4",
    "r_no3", "r_no2", "r_chla", "r_phaeo",
]
SHALLOW_LIMIT_M = 139.0
QUARTIC = 4
NUTRIENTS = ["r_sio3", "r_po4", "r_no3", "r_no2"]
# Seasons by quarter of the year.
SEASONS = {1: "Winter", 2: "Spring", 3: "Summer", 4: "Autumn"}


def bottle_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bottle column: rows, NULLs and NULL percentage."""
    return null_profile(read_table(spark, data_dir, "bottle"))


def clean_bottles(bottle: DataFrame) -> DataFrame:
    """Bottles complete in every kept measure and shallower than the depth limit."""
    complete = F.lit(True)
    for m in KEPT_MEASURES:
        complete = complete & F.col(m).isNotNull()
    return bottle.filter(complete & (F.col("depth_m") < SHALLOW_LIMIT_M)).select("btl_id", "cst_id", "quarter", *KEPT_MEASURES)


def bottle_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned bottle table, one row per kept bottle."""
    return clean_bottles(read_table(spark, data_dir, "bottle"))


def bottle_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores (population deviation) of the cleaned measures, long form."""
    clean = bottle_clean(spark, data_dir)
    z = zscore_columns(clean, KEPT_MEASURES)
    entries = [F.struct(F.lit(m).alias("measure"), z[m].alias("z")) for m in KEPT_MEASURES]
    return clean.select("btl_id", F.explode(F.array(*entries)).alias("_e")).select("btl_id", "_e.*")


def ranked_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of different cleaned measures by Pearson r, with a
    strength band and a rank (r descending, NULLs last, ties by a then b)."""
    from pyspark.sql import Window

    pairs = correlation_matrix(bottle_clean(spark, data_dir), KEPT_MEASURES, include_self=False)
    # One row per measure pair (a fixed, small number), so a global ranking window is cheap.
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("a"), F.col("b"))
    return pairs.select("a", "b", "r", strength_band(F.col("r")).alias("band"), F.row_number().over(w).cast("int").alias("rank"))


def salinity_temp_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of temperature on salinity over cleaned bottles."""
    return linear_fit(bottle_clean(spark, data_dir), "r_salinity", "r_temp")


def _quartic(clean: DataFrame, stats_from: DataFrame | None = None):
    z = zscore_columns(clean, ["r_salinity"], stats_from)["r_salinity"]
    return z, polynomial_fit(clean, z, F.col("r_temp"), QUARTIC)


def salinity_temp_quartic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartic least-squares fit of temperature on standardised salinity:
    one row per power with its coefficient and the fit's mean squared error."""
    clean = bottle_clean(spark, data_dir)
    z, coef = _quartic(clean)
    if coef is None:
        return spark.createDataFrame([], "power int, coefficient double, mse double")
    err = F.col("r_temp") - polynomial_value(z, list(coef))
    mse = clean.agg(F.avg(err * err)).scalar()
    rows = spark.createDataFrame([(k, float(c)) for k, c in enumerate(coef)], "power int, coefficient double")
    return rows.withColumn("mse", mse)


def quartic_temperature_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted temperature and residual per cleaned bottle from the quartic fit."""
    clean = bottle_clean(spark, data_dir)
    z, coef = _quartic(clean)
    if coef is None:
        return spark.createDataFrame([], "btl_id long, r_salinity double, r_temp double, predicted double, residual double")
    pred = polynomial_value(z, list(coef))
    return clean.select("btl_id", "r_salinity", "r_temp", pred.alias("predicted"), (F.col("r_temp") - pred).alias("residual"))


def bottle_train_test_split(spark: SparkSession, data_dir: str, seed: int = 0, fraction: float = 0.8) -> DataFrame:
    """Repeatable train/test label per cleaned bottle from a hash of seed and id."""
    return bottle_clean(spark, data_dir).select("btl_id", hash_split(F.col("btl_id"), seed, fraction).alias("split"))


def regression_comparison(spark: SparkSession, data_dir: str, seed: int = 0, fraction: float = 0.8) -> DataFrame:
    """Linear and quartic temperature-on-salinity models fitted on the training
    split (scaler fitted there too) and scored on both splits."""
    clean = bottle_clean(spark, data_dir).withColumn("split", hash_split(F.col("btl_id"), seed, fraction))
    train = clean.filter(F.col("split") == "train")
    z = zscore_columns(clean, ["r_salinity", "r_temp"], stats_from=train)
    scaled = clean.select("split", z["r_salinity"].alias("x"), z["r_temp"].alias("y"))
    scaled_train = scaled.filter(F.col("split") == "train")
    lin = polynomial_fit(scaled_train, F.col("x"), F.col("y"), 1)
    quart = polynomial_fit(scaled_train, F.col("x"), F.col("y"), QUARTIC)
    models = {"linear": lin, "quartic": quart}
    parts = []
    for name, coef in models.items():
        if coef is None:
            continue
        pred = polynomial_value(F.col("x"), list(coef))
        err = F.col("y") - pred
        parts.append(scaled.groupBy("split").agg(
            F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.var_pop("y").alias("_v"),
        ).select(F.lit(name).alias("model"), "split", "n", "mse",
                 F.when(F.col("_v") > 0, F.lit(1.0) - F.col("mse") / F.col("_v")).alias("r2")))
    # Without enough different bottles to fit a model there are no rows.
    out = spark.createDataFrame([], "model string, split string, n long, mse double, r2 double")
    for p in parts:
        out = out.unionByName(p)
    return out


def bottle_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned bottles counted on a 0.1 salinity by 1 degree temperature grid."""
    g = scatter_grid(bottle_clean(spark, data_dir), "r_salinity", "r_temp", 0.1, 1.0)
    return g.select(F.col("x_cell").alias("sal_cell"), F.col("y_cell").alias("temp_cell"),
                    F.col("x_lo").alias("sal_lo"), F.col("y_lo").alias("temp_lo"), F.col("n").alias("bottles"))


def every_nth_bottle(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Systematic sample: every ``n``-th bottle in id order, with its position."""
    b = read_table(spark, data_dir, "bottle").select("btl_id")
    return slice_rows(b, [F.col("btl_id").asc()], 0, None, n).select("btl_id", "position")


def standard_depth_bottles(spark: SparkSession, data_dir: str, step: float = 10.0) -> DataFrame:
    """Bottles whose depth is an exact whole multiple of ``step`` metres."""
    b = read_table(spark, data_dir, "bottle").select("btl_id", "cst_id", "depth_m")
    return b.filter(F.col("depth_m").isNotNull() & is_multiple(F.col("depth_m"), step))


def thermocline_depth(spark: SparkSession, data_dir: str, tie: float = 1e-9) -> DataFrame:
    """For each cast, the neighbouring depths between which temperature falls fastest, in degrees per metre.

    Bottles from one depth count as one, with their mean temperature.  Of
    gradients within ``tie`` of the greatest the shallowest wins; where none is
    above ``tie``, temperature never falls and there is no such range.
    """
    levels = (read_table(spark, data_dir, "bottle").filter(F.col("r_temp").isNotNull())
              .groupBy("cst_id", "depth_m").agg(F.avg("r_temp").alias("_t")))
    cast = Window.partitionBy("cst_id")
    above = lambda c: F.lag(c).over(cast.orderBy("depth_m"))
    steps = levels.select("cst_id", "depth_m", above("depth_m").alias("top_m"), ((above("_t") - F.col("_t")) / (F.col("depth_m") - above("depth_m"))).alias("gradient"))
    steps = steps.withColumn("_most", F.max("gradient").over(cast))
    steepest = F.when((F.col("_most") > tie) & (F.col("gradient") >= F.col("_most") - tie), F.struct("top_m", F.col("depth_m").alias("bottom_m"), "gradient"))
    found = steps.groupBy("cst_id").agg(F.count(F.lit(1)).alias("depths"), F.min(steepest).alias("_s"))
    return found.filter(F.col("depths") > 1).select("cst_id", "depths", "_s.*")


def bottle_nutrient_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural logarithms of the nutrients in each cleaned bottle, with its season, for plots that span their magnitudes.

    Values have three decimals; a nutrient that is 0 or less has no logarithm.
    """
    clean = bottle_clean(spark, data_dir).select("btl_id", "quarter", *NUTRIENTS)
    logs = round_columns(map_columns(clean, lambda c: column_math(c, "ln"), exclude=["btl_id", "quarter"]), 3)
    return join_lookup(logs, "quarter", SEASONS, "season").drop("quarter")


_CLEAN_SQL = "(SELECT btl_id, cst_id, quarter, " + ", ".join(KEPT_MEASURES) + " FROM bottle WHERE " + " AND ".join(
    f"{m} IS NOT NULL" for m in KEPT_MEASURES) + f" AND depth_m < {SHALLOW_LIMIT_M})"

BOTTLE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_percent FROM bottle"
    for c in ["btl_id", "cst_id", "depth_m", "r_pres", "r_temp", "r_potemp", "r_salinity", "r_sigma", "r_sva", "r_dynht",
              "r_o2", "r_o2sat", "r_sio3", "r_po4", "r_no3", "r_no2", "r_nh4", "r_chla", "r_phaeo", "quarter"]
)

BOTTLE_CLEAN_SQL = f"SELECT * FROM {_CLEAN_SQL}"

BOTTLE_STANDARDIZE_SQL = "\nUNION ALL\n".join(
    f"SELECT btl_id, '{m}' AS measure, CASE WHEN stddev_pop({m}) OVER () > 0 THEN ({m} - avg({m}) OVER ()) / stddev_pop({m}) OVER () ELSE 0.0 END AS z FROM {_CLEAN_SQL}"
    for m in KEPT_MEASURES
)

RANKED_CORRELATIONS_SQL = "WITH h AS (" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM {_CLEAN_SQL}"
    for i, a in enumerate(KEPT_MEASURES) for b in KEPT_MEASURES[i + 1:]
) + """), p AS (SELECT a, b, r FROM h UNION ALL SELECT b, a, r FROM h)
SELECT a, b, r, CASE WHEN r IS NULL THEN NULL WHEN abs(r) >= 0.9 THEN 'very strong' WHEN abs(r) >= 0.7 THEN 'strong'
  WHEN abs(r) >= 0.5 THEN 'moderate' WHEN abs(r) >= 0.3 THEN 'weak' ELSE 'negligible' END AS band,
  (row_number() OVER (ORDER BY r DESC NULLS LAST, a, b))::INTEGER AS rank
FROM p"""

SALINITY_TEMP_LINEAR_FIT_SQL = f"""
SELECT regr_count(r_temp, r_salinity)::BIGINT AS n, regr_slope(r_temp, r_salinity) AS slope,
  regr_intercept(r_temp, r_salinity) AS intercept, regr_r2(r_temp, r_salinity) AS r_squared FROM {_CLEAN_SQL}
"""

BOTTLE_SCATTER_GRID_SQL = f"""
SELECT floor(r_salinity / 0.1)::BIGINT AS sal_cell, floor(r_temp / 1.0)::BIGINT AS temp_cell,
  floor(r_salinity / 0.1)::BIGINT * 0.1::DOUBLE AS sal_lo, floor(r_temp / 1.0)::BIGINT * 1.0::DOUBLE AS temp_lo, count(*)::BIGINT AS bottles
FROM {_CLEAN_SQL} GROUP BY 1, 2
"""

EVERY_NTH_BOTTLE_SQL = """
SELECT btl_id, position FROM (SELECT btl_id, (row_number() OVER (ORDER BY btl_id) - 1)::BIGINT AS position FROM bottle)
WHERE position % 10 = 0
"""

STANDARD_DEPTH_BOTTLES_SQL = "SELECT btl_id, cst_id, depth_m FROM bottle WHERE depth_m IS NOT NULL AND depth_m % 10 = 0"

THERMOCLINE_DEPTH_SQL = """
WITH l AS (SELECT cst_id, depth_m, avg(r_temp) AS t FROM bottle WHERE r_temp IS NOT NULL GROUP BY ALL),
s AS (SELECT cst_id, depth_m, lag(depth_m) OVER c AS top_m, (lag(t) OVER c - t) / (depth_m - lag(depth_m) OVER c) AS g FROM l WINDOW c AS (PARTITION BY cst_id ORDER BY depth_m)),
m AS (SELECT *, max(g) OVER (PARTITION BY cst_id) AS most FROM s)
SELECT cst_id, count(*)::BIGINT AS depths, min(top_m) FILTER (most > 1e-9 AND g >= most - 1e-9) AS top_m,
  min(depth_m) FILTER (most > 1e-9 AND g >= most - 1e-9) AS bottom_m, arg_min(g, depth_m) FILTER (most > 1e-9 AND g >= most - 1e-9) AS gradient
FROM m GROUP BY cst_id HAVING count(*) > 1
"""

BOTTLE_NUTRIENT_LOGS_SQL = "SELECT btl_id, " + ", ".join(
    f"CASE WHEN {c} > 0 THEN round(ln({c}), 3) END AS {c}" for c in NUTRIENTS
) + f", ['Winter', 'Spring', 'Summer', 'Autumn'][quarter] AS season FROM {_CLEAN_SQL}"

"""Labelled cell samples: standardisation, principal components, vector
angles between neighbouring samples and per-label feature statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.functions.arrays import dot, vector_angle, vectors_orthogonal
from gristmill.operators.features import hash_split
from gristmill.operators.models import logistic_fit, logistic_value, pca_project, pca_variance, zscore_columns
from gristmill.operators.order import with_positions
from gristmill.sources.schemas import CELL_FEATURES
from gristmill.sources.tables import read_table

FEATURES = list(CELL_FEATURES)
# Weight of the squared coefficients in the fit of diagnoses, beside the mean loss.
PENALTY = 0.005


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_sample")


def cell_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores (population deviation) of the thirty measures, long form."""
    cells = _cells(spark, data_dir)
    z = zscore_columns(cells, FEATURES)
    entries = [F.struct(F.lit(f).alias("feature"), z[f].alias("z")) for f in FEATURES]
    return cells.select("sample_id", F.explode(F.array(*entries)).alias("_e")).select("sample_id", "_e.*")


def cell_pca_scores(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Scores on the first two principal components of the standardised measures."""
    return pca_project(_cells(spark, data_dir), FEATURES, k, keep=["sample_id", "label"])


def cell_pca_variance(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Share of total variance explained by each of the first ``k`` components."""
    return pca_variance(_cells(spark, data_dir), FEATURES, k)


def component_map_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per diagnosis and cell of the plane of the first two components.

    Cells are one unit wide and centred on whole numbers.
    """
    diagnosis = F.when(F.col("label") == 1, "Malignant").when(F.col("label") == 0, "Benign")
    cell = {f"{c}_cell": F.floor(F.col(c) + 0.5) for c in ("pc1", "pc2")}
    return (cell_pca_scores(spark, data_dir).withColumns({"diagnosis": diagnosis, **cell}).filter("diagnosis IS NOT NULL")
            .groupBy("diagnosis", *cell).agg(F.count(F.lit(1)).alias("samples")))


def sample_vector_angles(spark: SparkSession, data_dir: str, tol: float = 0.01) -> DataFrame:
    """Dot product, angle and orthogonality flag between each sample's measure
    vector and that of the sample with the next larger id.

    Neighbours are paired by an equi-join on consecutive positions (computed
    without a single-task window).
    """
    cells = _cells(spark, data_dir).select("sample_id", F.array(*FEATURES).alias("v"))
    placed = with_positions(cells, [F.col("sample_id").asc()], "pos")
    nxt = placed.select(F.col("sample_id").alias("next_id"), F.col("v").alias("w"), (F.col("pos") - 1).alias("pos"))
    pairs = placed.join(nxt, "pos")
    angle = vector_angle(F.col("v"), F.col("w"))
    return pairs.select("sample_id", "next_id", dot(F.col("v"), F.col("w")).alias("dot"), angle.alias("angle"),
                        vectors_orthogonal(angle, tol).alias("orthogonal"))


def feature_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample variance, deviation, min and max per label and measure."""
    cells = _cells(spark, data_dir)
    aggs = []
    for f in FEATURES:
        aggs += [F.count(f).alias(f"{f}__n"), F.avg(f).alias(f"{f}__mean"), F.var_samp(f).alias(f"{f}__var"),
                 F.stddev_samp(f).alias(f"{f}__std"), F.min(f).alias(f"{f}__min"), F.max(f).alias(f"{f}__max")]
    wide = cells.groupBy("label").agg(*aggs)
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").alias("n"), F.col(f"{f}__mean").alias("mean"),
                        F.col(f"{f}__var").alias("variance"), F.col(f"{f}__std").alias("std"),
                        F.col(f"{f}__min").alias("min"), F.col(f"{f}__max").alias("max")) for f in FEATURES]
    return wide.select("label", F.explode(F.array(*entries)).alias("_e")).select("label", "_e.*")


def diagnosis_predictions(spark: SparkSession, data_dir: str, seed: int = 0, fraction: float = 0.8) -> DataFrame:
    """Each sample's diagnosis beside the one that a logistic model predicts.

    The measures are scaled, and the model fitted, on the training samples only.
    """
    cells = _cells(spark, data_dir).withColumn("split", hash_split(F.col("sample_id"), seed, fraction))
    train = cells.filter(F.col("split") == "train")
    z = zscore_columns(cells, FEATURES, stats_from=train)
    intercept, weights = logistic_fit(train.select("label", *[z[f].alias(f) for f in FEATURES]), FEATURES, "label", penalty=PENALTY)
    p = logistic_value([z[f] for f in FEATURES], intercept, weights)
    named = lambda malignant: F.when(malignant, "Malignant").otherwise("Benign")
    return (cells.select("sample_id", "split", named(F.col("label") == 1).alias("diagnosis"), p.alias("probability"))
            .withColumn("predicted", named(F.col("probability") >= 0.5)))


CELL_STANDARDIZE_SQL = "\nUNION ALL\n".join(
    f"SELECT sample_id, '{f}' AS feature, CASE WHEN stddev_pop({f}) OVER () > 0 THEN ({f} - avg({f}) OVER ()) / stddev_pop({f}) OVER () ELSE 0.0 END AS z FROM cell_sample"
    for f in FEATURES
)

SAMPLE_VECTOR_ANGLES_SQL = """
WITH v AS (SELECT sample_id, [""" + ", ".join(FEATURES) + """]::DOUBLE[] AS a,
             lead(sample_id) OVER (ORDER BY sample_id) AS next_id,
             lead([""" + ", ".join(FEATURES) + """]::DOUBLE[]) OVER (ORDER BY sample_id) AS b FROM cell_sample),
d AS (SELECT sample_id, next_id, list_dot_product(a, b) AS dot,
        sqrt(list_dot_product(a, a)) * sqrt(list_dot_product(b, b)) AS den FROM v WHERE next_id IS NOT NULL),
g AS (SELECT sample_id, next_id, dot, CASE WHEN den > 0 THEN acos(greatest(-1.0, least(1.0, dot / den))) END AS angle FROM d)
SELECT sample_id, next_id, dot, angle, CASE WHEN angle IS NOT NULL THEN abs(pi() / 2 - angle) < 0.01 END AS orthogonal FROM g
"""

FEATURE_STATS_BY_LABEL_SQL = "\nUNION ALL\n".join(
    f"SELECT label, '{f}' AS feature, count({f})::BIGINT AS n, avg({f}) AS mean, var_samp({f}) AS variance, "
    f"stddev_samp({f}) AS std, min({f}) AS min, max({f}) AS max FROM cell_sample GROUP BY label"
    for f in FEATURES
)

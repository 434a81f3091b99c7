"""Least-squares fits, predictions, error metrics and principal components.

Fitting is a distributed aggregation: the data contribute sums (moments,
power sums or a correlation matrix) in one pass, and only that small set of
parameters reaches the driver, where a system of at most a few dozen
unknowns is solved.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristmill.operators.features import fit_row


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x``: n, slope, intercept
    and R^2 (1 - mean squared residual / population variance of y); the slope
    is NULL when x is constant."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    return df.agg(
        F.regr_count(ys, xs).alias("n"),
        F.regr_slope(ys, xs).alias("slope"),
        F.regr_intercept(ys, xs).alias("intercept"),
        F.regr_r2(ys, xs).alias("r_squared"),
    )


def polynomial_terms(col: Column, degree: int) -> list[Column]:
    """Powers 0..degree of a column."""
    return [F.lit(1.0)] + [F.pow(col, F.lit(float(k))) for k in range(1, degree + 1)]


def polynomial_fit(df: DataFrame, x: Column, y: Column, degree: int) -> np.ndarray | None:
    """Least-squares polynomial coefficients ``c0..c_degree`` of ``y`` on ``x``.

    One aggregation gathers the power sums ``sum x^k`` (k <= 2 * degree) and
    ``sum y x^k``; the normal equations are then solved on the driver.  Returns
    None when fewer than ``degree + 1`` distinct x values exist.
    """
    aggs = {f"sx{k}": F.sum(F.pow(x, F.lit(float(k)))) for k in range(0, 2 * degree + 1)}
    aggs |= {f"sxy{k}": F.sum(y * F.pow(x, F.lit(float(k)))) for k in range(0, degree + 1)}
    aggs["distinct_x"] = F.count_distinct(x)
    row = df.filter(x.isNotNull() & y.isNotNull()).agg(*[v.alias(k) for k, v in aggs.items()]).first()
    if row is None or (row["distinct_x"] or 0) < degree + 1:
        return None
    a = np.array([[row[f"sx{i + j}"] for j in range(degree + 1)] for i in range(degree + 1)], dtype=float)
    b = np.array([row[f"sxy{i}"] for i in range(degree + 1)], dtype=float)
    return np.linalg.solve(a, b)


def polynomial_value(x: Column, coefficients: Sequence[float]) -> Column:
    """``c0 + c1 x + c2 x^2 + ...`` evaluated by Horner's rule."""
    out = F.lit(float(coefficients[-1]))
    for c in reversed(coefficients[:-1]):
        out = out * x + F.lit(float(c))
    return out


def regression_metrics(df: DataFrame, y: str, prediction: str) -> DataFrame:
    """n, mean squared error and R^2 = 1 - MSE / population variance of y."""
    err = F.col(y) - F.col(prediction)
    return df.agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.var_pop(F.col(y)).alias("_var"),
    ).select("n", "mse", F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var")).alias("r2"))


def zscore_columns(df: DataFrame, cols: Sequence[str], stats_from: DataFrame | None = None) -> dict[str, Column]:
    """Z-score expressions (population deviation; 0 for a constant column),
    with means and deviations taken from ``stats_from`` (default ``df``)."""
    src = stats_from if stats_from is not None else df
    s = fit_row(src, {f"{c}__m": F.avg(c) for c in cols} | {f"{c}__s": F.stddev_pop(c) for c in cols})
    return {
        c: F.when(s[f"{c}__s"] > 0, (F.col(c) - s[f"{c}__m"]) / s[f"{c}__s"]).otherwise(F.lit(0.0)) for c in cols
    }


def logistic_fit(df: DataFrame, cols: Sequence[str], label: str, penalty: float = 0.0) -> tuple[float, np.ndarray]:
    """Intercept and coefficients that minimise the mean log loss plus ``penalty`` times the sum of squared coefficients.

    ``label`` is 0 or 1.  Tasks sum the gradient over their rows, and only such
    sums reach the driver, pass after pass.  Without rows all are 0.  With one
    label only the intercept is infinite, so all rows are given that label.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    rows = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(df).select("_features", F.col(label).cast("double").alias("_label"))
    if rows.isEmpty():
        return 0.0, np.zeros(len(cols))
    # This model's penalty is half its parameter times the squares.
    model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=2 * penalty, standardization=False, family="binomial",
                               tol=1e-10, maxIter=500).fit(rows)
    return float(model.intercept), model.coefficients.toArray()


def logistic_value(values: Sequence[Column], intercept: float, weights: Sequence[float]) -> Column:
    """Probability of label 1 from a logistic model."""
    total = F.lit(float(intercept))
    for x, w in zip(values, weights):
        total = total + x * F.lit(float(w))
    return 1.0 / (1.0 + F.exp(-total))


def correlation_eigen(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (as columns) of the
    Pearson correlation matrix of ``cols``.

    The matrix comes from MLlib's distributed correlation; each eigenvector is
    signed so its largest-magnitude loading is positive (lowest index on ties).
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    vec = VectorAssembler(inputCols=list(cols), outputCol="_features", handleInvalid="skip").transform(df.select(*cols))
    corr = Correlation.corr(vec, "_features", "pearson").first()[0].toArray()
    corr = np.nan_to_num(corr, nan=0.0)
    values, vectors = np.linalg.eigh(corr)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    for k in range(vectors.shape[1]):
        mags = np.abs(vectors[:, k])
        top = int(np.flatnonzero(mags >= mags.max() - 1e-12)[0])
        if vectors[top, k] < 0:
            vectors[:, k] = -vectors[:, k]
    return values, vectors


def component_scores(z: dict[str, Column], vectors: np.ndarray, k: int, prefix: str = "pc") -> list[Column]:
    """Scores on the first ``k`` components: dot products of z-scores with loadings."""
    names = list(z)
    out = []
    for j in range(k):
        expr = None
        for i, c in enumerate(names):
            term = z[c] * F.lit(float(vectors[i, j]))
            expr = term if expr is None else expr + term
        out.append(expr.alias(f"{prefix}{j + 1}"))
    return out


def pca_project(df: DataFrame, cols: Sequence[str], k: int = 2, keep: Sequence[str] = ()) -> DataFrame:
    """Scores on the first ``k`` principal components of the standardised columns."""
    _, vectors = correlation_eigen(df, cols)
    z = zscore_columns(df, cols)
    return df.select(*keep, *component_scores(z, vectors, k))


def pca_variance(df: DataFrame, cols: Sequence[str], k: int = 2) -> DataFrame:
    """Share of total variance explained by each of the first ``k`` components."""
    values, _ = correlation_eigen(df, cols)
    total = float(values.sum())
    rows = [(j + 1, float(values[j]) / total) for j in range(min(k, len(values)))]
    return df.sparkSession.createDataFrame(rows, "component int, explained_ratio double")


def polynomial_features(df: DataFrame, col: str, degree: int, prefix: str | None = None) -> DataFrame:
    """Columns ``<prefix>0 .. <prefix>degree`` holding the powers of ``col`` (power 0 is 1)."""
    prefix = prefix or f"{col}_pow"
    return df.withColumns({f"{prefix}{k}": term for k, term in enumerate(polynomial_terms(F.col(col), degree))})


def predict(df: DataFrame, x: Column, coefficients: Sequence[float], name: str = "prediction") -> DataFrame:
    """Fitted value per row from polynomial coefficients (lowest power first)."""
    return df.withColumn(name, polynomial_value(x, list(coefficients)))


def train_test_split(df: DataFrame, key: str, fraction: float = 0.8, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Repeatable train and test parts from a hash of ``(seed, key)``."""
    from gristmill.operators.features import hash_split

    tagged = df.withColumn("_split", hash_split(F.col(key), seed, fraction))
    return (tagged.filter(F.col("_split") == "train").drop("_split"), tagged.filter(F.col("_split") == "test").drop("_split"))

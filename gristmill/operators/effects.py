"""Least squares with numeric terms and one effect for each value of some categories.

Categories may have any number of values, so there is no 0/1 column for each.
Spark sums the normal equations by value and by pair of values that occur
together; the driver gets these sums, whose number depends on the values and
not on the rows, and solves for the effects.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, combinations_with_replacement
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristmill.operators.models import zscore_columns


def _solve(rows: np.ndarray, cols: np.ndarray, sums: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve the normal equations, given as sparse entries, by conjugate gradients.

    Terms that depend on each other leave many solutions with the same fitted
    values; this finds one of them.
    """
    size = len(right)
    diagonal = np.bincount(rows[rows == cols], sums[rows == cols], size)
    scale = np.where(diagonal > 0, 1 / np.sqrt(np.where(diagonal > 0, diagonal, 1)), 0)
    sums, right = sums * scale[rows] * scale[cols], right * scale
    found, left = np.zeros(size), right.copy()
    step, norm = left.copy(), left @ left
    enough = norm * 1e-28
    for _ in range(20 * size):
        if norm <= enough:
            break
        ahead = np.bincount(rows, sums * step[cols], size)
        curve = step @ ahead
        if curve <= 0:
            break
        found += norm / curve * step
        left -= norm / curve * ahead
        before, norm = norm, left @ left
        step = left + norm / before * step
    return found * scale


def expected_values(df: DataFrame, y: str, numeric: Sequence[str], categories: Sequence[str], name: str) -> DataFrame:
    """Add ``name``, the fitted value of ``y`` from an intercept, numeric terms and category effects.

    Every row counts alike and nothing is penalised.  Rows with a NULL in any of
    the columns named take no part in the fit and get NULL.
    """
    scaled = zscore_columns(df, numeric)
    x: list[Column] = [F.lit(1.0), *[scaled[c] for c in numeric]]
    xs, cs = [f"x{k}" for k in range(len(x))], [f"c{k}" for k in range(len(categories))]
    needed = [y, *numeric, *categories]
    data = df.dropna(subset=needed).select(F.col(y).cast("double").alias("y"), *[e.alias(n) for e, n in zip(x, xs)],
                     *[F.col(c).alias(n) for c, n in zip(categories, cs)])

    squares = list(combinations_with_replacement(range(len(xs)), 2))
    overall = data.agg(*[F.sum(F.col(xs[a]) * F.col(xs[b])) for a, b in squares], *[F.sum(F.col(c) * F.col("y")) for c in xs]).first()
    if overall[0] is None:
        return df.withColumn(name, F.lit(None).cast("double"))
    entries = [(a, b, s) for (a, b), s in zip(squares, overall)]
    right = list(overall[len(squares):])

    index: dict[tuple[int, object], int] = {}
    if categories:
        by_value = data.groupingSets([[F.col(c)] for c in cs], *cs).agg(F.grouping_id().alias("g"), F.sum("y"), *[F.sum(c) for c in xs])
        for row in by_value.collect():
            which, = _grouped(row["g"], len(cs))
            at = index[which, row[which]] = len(right)
            right.append(row[len(cs) + 1])
            entries += [(k, at, s) for k, s in enumerate(row[len(cs) + 2:])]
            entries.append((at, at, row[len(cs) + 2]))
    if len(categories) > 1:
        pairs = data.groupingSets([[F.col(a), F.col(b)] for a, b in combinations(cs, 2)], *cs).agg(F.grouping_id().alias("g"), F.count(F.lit(1)))
        for row in pairs.collect():
            a, b = _grouped(row["g"], len(cs))
            entries.append((index[a, row[a]], index[b, row[b]], row[len(cs) + 1]))

    one, other, sums = (np.array(v) for v in zip(*entries))
    mirrored = one != other
    effects = _solve(np.concatenate([one, other[mirrored]]), np.concatenate([other, one[mirrored]]),
                     np.concatenate([sums, sums[mirrored]]).astype(float), np.array(right, float))

    total = sum((F.lit(float(e)) * c for e, c in zip(effects, x)), F.lit(0.0))
    kept = df.columns
    out = df.withColumn(name, F.when(reduce(and_, [F.col(c).isNotNull() for c in needed]), total))
    for k, c in enumerate(categories):
        values = {value: float(effects[at]) for (which, value), at in index.items() if which == k}
        # Spark knows the size of an Arrow table, so it broadcasts the effects only if they are few.
        table = df.sparkSession.createDataFrame(pa.table({"_value": list(values), "_effect": list(values.values())}))
        out = out.join(table, F.col(c) == F.col("_value"), "left").withColumn(name, F.col(name) + F.col("_effect")).select(*kept, name)
    return out


def _grouped(grouping_id: int, n: int) -> list[int]:
    """Which of ``n`` columns a row of grouping sets is grouped by."""
    return [k for k in range(n) if not grouping_id >> (n - 1 - k) & 1]

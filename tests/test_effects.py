"""Least squares with category effects against a plain fit."""

from __future__ import annotations

import numpy as np
import pytest

from gristmill.operators.effects import expected_values

SCHEMA = "id long, y double, a double, b double, c string, d long"


def plain_fit(rows: list[tuple]) -> np.ndarray:
    y, a, b = (np.array([r[k] for r in rows], float) for k in (1, 2, 3))
    c, d = ([r[k] for r in rows] for k in (4, 5))
    terms = [np.ones(len(rows)), a, b, *[np.array([x == v for x in col], float) for col in (c, d) for v in set(col)]]
    terms = np.stack(terms, axis=1)
    return terms @ np.linalg.lstsq(terms, y, rcond=None)[0]


@pytest.mark.parametrize("n, levels", [(400, 5), (400, 300), (6, 6), (1, 1)])
def test_expected_values(spark, n, levels):
    """Few and many values, more terms than rows, and a column that follows from another."""
    rng = np.random.default_rng(n + levels)
    rows = []
    for k in range(n):
        a, c, d = float(rng.normal()), int(rng.integers(levels)), int(rng.integers(3))
        rows.append((k, 3 * a + c % 7 - d + float(rng.normal()), a, 2 * a + 1, f"v{c}" if c % 2 else f"V{c - c % 2} ", d))
    want = plain_fit(rows)
    got = expected_values(spark.createDataFrame(rows, SCHEMA), "y", ["a", "b"], ["c", "d"], "fit").collect()
    assert len(got) == n
    assert [r["fit"] for r in sorted(got)] == pytest.approx(want, abs=1e-7)


def test_expected_values_without_complete_rows(spark):
    rows = [(1, 2.0, 1.0, 1.0, "x", 1), (2, 4.0, 2.0, 1.0, "x", 1), (3, None, 1.0, 1.0, "x", 1), (4, 1.0, 1.0, 1.0, None, 1), (5, 1.0, 1.0, 1.0, "x", None),
            (6, 9.0, 1.0, None, "x", 1)]
    got = expected_values(spark.createDataFrame(rows, SCHEMA), "y", ["a", "b"], ["c", "d"], "fit").collect()
    fits = {r["id"]: r["fit"] for r in got}
    assert fits[1] == pytest.approx(2.0) and fits[2] == pytest.approx(4.0)
    assert fits[3] is None and fits[4] is None and fits[5] is None and fits[6] is None
    assert expected_values(spark.createDataFrame([], SCHEMA), "y", ["a"], ["c"], "fit").collect() == []
    incomplete = spark.createDataFrame(rows[2:5], SCHEMA)
    assert [r["fit"] for r in expected_values(incomplete, "y", ["a"], ["c", "d"], "fit").collect()] == [None] * 3

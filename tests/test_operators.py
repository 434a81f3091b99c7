"""Small hand-built cases for the operators, each checked against a
brute-force computation in plain Python, pandas or NumPy."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gristmill.functions.arrays import dot, matrix_cell, matrix_elementwise, matrix_row_dot, vector_angle, vectors_orthogonal
from gristmill.functions.dates import deadline_status
from gristmill.functions.numbers import percent_half_up
from gristmill.functions.text import contains_phrase, format_currency, normalize_title, title_case
from gristmill.operators.aggregate import describe, most_frequent, frequency_stats
from gristmill.operators.changes import current_rows_where, latest_by
from gristmill.operators.distribution import box_stats, correlation_matrix, density_curve, grouped_histogram, histogram
from gristmill.operators.features import band, hash_split, label_codes, one_hot, standard_scale
from gristmill.operators.models import correlation_eigen, polynomial_fit
from gristmill.operators.order import percentile_bucket, slice_rows, with_positions
from gristmill.operators.window import interpolate
from gristmill.operators.ranges import join_nearest, join_opposed


def test_latest_by_keeps_newest_version_despite_copies_and_late_rows(spark):
    rows = [
        (1, 10, "open"), (1, 20, "closed"), (1, 20, "closed"),  # a re-delivered copy
        (2, 30, "closed"), (2, 5, "open"),  # the older version arrives late
        (3, 1, None),
    ]
    df = spark.createDataFrame(rows, "id long, v long, state string").repartition(3)
    got = {r.id: (r.v, r.state) for r in latest_by(df, ["id"], "v").collect()}
    assert got == {1: (20, "closed"), 2: (30, "closed"), 3: (1, None)}


def test_current_rows_where_equals_fold_then_filter(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(50), rnd.randrange(1000), rnd.choice([None, rnd.randrange(20)])) for _ in range(400)]
    rows = list({(k, v): (k, v, x) for k, v, x in rows}.values())
    df = spark.createDataFrame(rows, "k long, v long, x long")
    pred = F.col("x").between(5, 9)
    want = sorted(tuple(r) for r in latest_by(df, ["k"], "v").filter(pred).collect())
    got = sorted(tuple(r) for r in current_rows_where(df, ["k"], "v", pred).collect())
    assert got == want


@pytest.mark.parametrize("n", [1, 7, 99, 100, 101, 250])
def test_percentile_bucket_matches_ntile(spark, n):
    rnd = random.Random(n)
    rows = [(i, rnd.choice([None, 1, 2, 2, 3, 5])) for i in range(n)]  # ties and NULLs
    df = spark.createDataFrame(rows, "id long, x int").repartition(4)
    order = [F.col("x").asc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.percentile for r in percentile_bucket(df, order, 100).collect()}
    want = {r.id: r.p for r in df.select("id", F.ntile(100).over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want


def test_positions_and_slices(spark):
    df = spark.createDataFrame([(i * 3,) for i in range(53)], "id long").repartition(5)
    pos = {r.id: r.position for r in with_positions(df, [F.col("id")]).collect()}
    assert pos == {i * 3: i for i in range(53)}
    every = sorted(r.id for r in slice_rows(df, [F.col("id")], 0, None, 10).collect())
    assert every == [i * 3 for i in range(0, 53, 10)]


def test_interpolate_across_block_edges_matches_pandas(spark):
    rnd = random.Random(7)
    rows = []
    for s in (1, 2):
        for t in range(120):
            v = None if rnd.random() < 0.35 else float(rnd.randrange(100))
            rows.append((s, t, v))
    rows.append((3, 0, None))  # a series with no known value at all
    df = spark.createDataFrame(rows, "s long, t long, v double")
    got = interpolate(df, "s", "t", "v", "f", block=F.floor(F.col("t") / 7)).collect()
    got = {(r.s, r.t): r.f for r in got}
    pdf = pd.DataFrame(rows, columns=["s", "t", "v"]).sort_values(["s", "t"])
    for s, g in pdf.groupby("s"):
        want = g["v"].interpolate(method="linear", limit_area="inside")
        for t, w in zip(g["t"], want):
            f = got[(s, t)]
            if pd.isna(w):
                assert f is None
            else:
                assert f == pytest.approx(w)


def test_histogram_edges_and_zero_fill(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.5,), (10.0,), (None,)], "x double")
    h = {r.bin: r.n for r in histogram(df, "x", 4).collect()}
    assert h == {1: 2, 2: 1, 3: 0, 4: 1}
    same = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = histogram(same, "x", 2).orderBy("bin").collect()
    assert [(r.lo, r.hi, r.n) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]
    empty = spark.createDataFrame([], "x double")
    assert histogram(empty, "x", 3).count() == 0


def test_grouped_histogram_own_bins(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 10.0), ("b", 20.0), ("b", 20.0)], "g string, x double")
    rows = {(r.g, r.bin): (r.lo, r.hi, r.n) for r in grouped_histogram(df, "x", ["g"], 2).collect()}
    assert rows[("a", 1)] == (1.0, 2.0, 1) and rows[("a", 2)] == (2.0, 3.0, 1)
    assert rows[("b", 1)] == (10.0, 15.0, 1) and rows[("b", 2)] == (15.0, 20.0, 2)


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x long")
    r = describe(df, ["x"]).first()
    assert (r.n, r.q1, r.median, r.q3) == (4, 1.75, 2.5, 3.25)
    assert r.std == pytest.approx(np.std([1, 2, 3, 4], ddof=1))


def test_box_stats_matches_numpy(spark):
    rnd = random.Random(5)
    vals = [rnd.gauss(50, 10) for _ in range(300)] + [200.0, -80.0]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    r = {x.segment: x for x in box_stats(df, "p", {"all": F.lit(True), "none": F.col("p") > 1e9}).collect()}
    q1, q3 = np.percentile(vals, [25, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    a = np.array(vals)
    assert r["all"].lower_whisker == pytest.approx(a[a >= lo].min())
    assert r["all"].upper_whisker == pytest.approx(a[a <= hi].max())
    assert r["all"].outliers == int(((a < lo) | (a > hi)).sum())
    assert r["none"].n == 0 and r["none"].q1 is None


def test_density_curve_matches_direct_sum(spark):
    ages = {"F": [20.0, 30.0, 30.0, 41.0], "M": [50.0, 52.0], "X": [33.0]}
    rows = [(g, a) for g, xs in ages.items() for a in xs]
    out = {(r.g, r.j): (r.x, r.density) for r in density_curve(spark.createDataFrame(rows, "g string, a double"), "a", "g", 5).collect()}
    assert not any(k[0] == "X" for k in out)
    allv = [a for _, a in rows]
    lo, hi = min(allv), max(allv)
    xs = np.array(ages["F"])
    h = xs.std(ddof=1) * len(xs) ** -0.2
    for j in range(5):
        x = lo + j * (hi - lo) / 4
        want = np.exp(-(((x - xs) / h) ** 2) / 2).sum() / math.sqrt(2 * math.pi) / (len(xs) * h)
        assert out[("F", j)][1] == pytest.approx(want)


def test_correlation_matrix_pairwise_complete(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, None, 5.0), (4.0, 7.9, 5.0), (None, 1.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.a, r.b): (r.n, r.r) for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    pdf = pd.DataFrame(rows, columns=["a", "b", "c"])
    assert got[("a", "b")][0] == 3
    assert got[("a", "b")][1] == pytest.approx(pdf["a"].corr(pdf["b"]))
    assert got[("a", "b")][1] == got[("b", "a")][1]
    assert got[("a", "a")][1] == pytest.approx(1.0)
    assert got[("a", "c")][1] is None  # constant column


def test_polynomial_fit_matches_numpy(spark):
    rnd = random.Random(11)
    xs = [rnd.uniform(-2, 2) for _ in range(200)]
    ys = [1 + 2 * x - 0.5 * x**3 + rnd.gauss(0, 0.1) for x in xs]
    df = spark.createDataFrame(list(zip(xs, ys)), "x double, y double")
    got = polynomial_fit(df, F.col("x"), F.col("y"), 4)
    want = np.polynomial.polynomial.polyfit(xs, ys, 4)
    assert np.allclose(got, want, atol=1e-8)
    few = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0)], "x double, y double")
    assert polynomial_fit(few, F.col("x"), F.col("y"), 4) is None


def test_pca_matches_numpy(spark):
    rnd = np.random.default_rng(2)
    base = rnd.normal(size=(300, 3))
    data = np.column_stack([base[:, 0], base[:, 0] * 2 + base[:, 1] * 0.1, base[:, 2], base[:, 1] + base[:, 2]])
    cols = ["a", "b", "c", "d"]
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], ", ".join(f"{c} double" for c in cols))
    values, vectors = correlation_eigen(df, cols)
    want = np.sort(np.linalg.eigvalsh(np.corrcoef(data, rowvar=False)))[::-1]
    assert np.allclose(values, want)
    for k in range(4):
        top = np.argmax(np.abs(vectors[:, k]))
        assert vectors[top, k] > 0


def test_two_feature_pca_eigenvalues(spark):
    rnd = np.random.default_rng(4)
    x = rnd.normal(size=500)
    y = 0.6 * x + rnd.normal(size=500)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    values, _ = correlation_eigen(df, ["x", "y"])
    r = np.corrcoef(x, y)[0, 1]
    assert np.allclose(values, [1 + r, 1 - r])


def test_standard_scale_laws(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (6.0, 3.0)], "a double, k double")
    out = standard_scale(df, ["a", "k"]).toPandas()
    assert out["a"].mean() == pytest.approx(0.0, abs=1e-12)
    assert out["a"].var(ddof=0) == pytest.approx(1.0)
    assert (out["k"] == 0.0).all()


def test_hash_split_is_repeatable_and_balanced(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = {r.k: r.s for r in df.select("k", hash_split(F.col("k"), 0, 0.8).alias("s")).collect()}
    b = {r.k: r.s for r in df.repartition(7).orderBy(F.rand(1)).select("k", hash_split(F.col("k"), 0, 0.8).alias("s")).collect()}
    assert a == b
    test_share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(test_share - 0.2) < 0.01


def test_bands_are_right_closed(spark):
    df = spark.createDataFrame([(0,), (9,), (10,), (14,), (100,), (101,), (None,)], "age int")
    out = [r.b for r in df.select(band(F.col("age"), [0, 9, 14, 100], ["<10", "10-14", "15+"]).alias("b")).collect()]
    assert out == [None, "<10", "10-14", "10-14", "15+", None, None]


def test_label_codes_binary_order(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), (None,), ("b",)], "s string")
    got = {(r.value, r.code) for r in label_codes(df, ["s"]).collect()}
    assert got == {("B", 0), ("a", 1), ("b", 2)}


def test_one_hot_has_a_column_for_every_level(spark):
    df = spark.range(1001).selectExpr("id", "IF(id = 7, NULL, concat('v', id % 1000)) AS c")
    out = one_hot(df, ["c"])
    assert len(out.columns) == 1000  # all levels but v7, and the id
    for r in out.collect():
        values = r.asDict()
        k = values.pop("id")
        assert {name for name, x in values.items() if x} == (set() if k == 7 else {f"c_v{k % 1000}"})


def test_one_hot_names_stay_apart(spark):
    df = spark.createDataFrame([("a.b", 1, "x"), ("A.B", 2, "y"), ("`", None, "z")], "`t t` string, n int, `N_1` string")
    rows = [tuple(r) for r in one_hot(df, ["t t", "n"]).collect()]
    assert one_hot(df, ["t t", "n"]).columns == ["N_1", "t t_A.B", "t t_`", "t t_a.b_2", "n_1_2", "n_2"]
    assert rows == [("x", 0, 0, 1, 1, 0), ("y", 1, 0, 0, 0, 1), ("z", 0, 1, 0, 0, 0)]


def test_numbers_json_and_spaces_are_read_strictly(spark):
    from gristmill.functions.numbers import parse_number
    from gristmill.functions.text import collapse_spaces
    from gristmill.sources.documents import is_json

    texts = ["1e400", "34f", "12d", "NaN", "Infinity", " 3.5 ", "-1e2", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number(F.col("t"))).collect()]
    assert got == [None, None, None, None, None, 3.5, -100.0, None, None]
    # Replies damaged on purpose.
    bodies = ['{"a": 1}', "{'a': 1}", '{"a": NaN}', '{"a": 1} more', '{"a": 1}, {"a": 2}', '{"a": ', ""]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in bodies], "t string").select(is_json(F.col("t"))).collect()]
    assert [bool(x) for x in got] == [True] + [False] * 6
    assert spark.range(1).select(collapse_spaces(F.lit("a\u3000 b "))).first()[0] == "a b"


def test_most_frequent_rules(spark):
    df = spark.createDataFrame([(3,), (1,), (3,), (1,), (2,), (None,), (None,), (None,)], "x int")
    assert [tuple(r) for r in most_frequent(df, "x").collect()] == [(1, 2)]
    unique = spark.createDataFrame([(1,), (2,)], "x int")
    assert most_frequent(unique, "x").count() == 0


def test_frequency_stats(spark):
    df = spark.createDataFrame([(20.0, 3), (30.0, 1), (40.0, 3)], "age double, n long")
    r = frequency_stats(df, "age", "n").first()
    expanded = [20.0] * 3 + [30.0] + [40.0] * 3
    assert r.mean == pytest.approx(np.mean(expanded))
    assert r.median == pytest.approx(np.median(expanded))
    assert r.mode == 20.0


def test_percent_half_up_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 200000), (0, 0)], "p long, w long")
    out = [r.v for r in df.select(percent_half_up(F.col("p"), F.col("w")).alias("v")).collect()]
    assert out == [12.5, 33.33, 66.67, 0.0, None]


def test_text_functions(spark):
    # Invented strings for the test.
    rows = [("VIT/MIN e.r. 3rd",), ("nausea",), ("ÉTÉ sürprise",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    out = [r.x for r in df.select(title_case(F.col("t")).alias("x")).collect()]
    assert out == ["Vit/Min E.R. 3Rd", "Nausea", "Été Sürprise", None]
    titles = spark.createDataFrame([("  sr. Nurse-2 ",), ("SR NURSE",), ("R/N 42",)], "t string")
    assert [r.x for r in titles.select(normalize_title(F.col("t")).alias("x")).collect()] == ["SR NURSE", "SR NURSE", "RN"]
    money = spark.createDataFrame([(2379.765,), (0.5,), (1234567.0,)], "v double")
    assert [r.x for r in money.select(format_currency(F.col("v")).alias("x")).collect()] == ["$2,379.77", "$0.50", "$1,234,567.00"]


def test_phrase_matching(spark):
    rows = [("ABDOMINAL PAIN",), ("abdominal  pain upper",), ("ABDOMINAL PAINFUL",), ("XABDOMINAL PAIN",), ("PAIN ABDOMINAL",), ("abdominal pain2",)]
    df = spark.createDataFrame(rows, "t string")
    out = [r.m for r in df.select(contains_phrase(F.col("t"), "Abdominal Pain").alias("m")).collect()]
    assert out == [True, True, False, False, False, False]


def test_deadline_status(spark):
    rows = [("2024-01-01 10:00:00", "2024-01-04 09:00:00", 3), ("2024-01-01 10:00:00", "2024-01-05 00:00:00", 3),
            ("2024-01-01 10:00:00", "2024-01-02 23:00:00", 3), ("2024-01-01 10:00:00", None, 3)]
    df = spark.createDataFrame(rows, "s string, e string, d int").select(
        F.col("s").cast("timestamp_ntz").alias("s"), F.col("e").cast("timestamp_ntz").alias("e"), "d")
    out = [r.x for r in df.select(deadline_status(F.col("s"), F.col("e"), F.col("d")).alias("x")).collect()]
    assert out == ["On Time", "Late", "Early", "Not Yet Returned"]


def test_vector_and_matrix_functions(spark):
    df = spark.createDataFrame([([1.0, 0.0], [0.0, 2.0], [[1.0, 2.0], [3.0, 4.0]]), ([0.0, 0.0], [1.0, 1.0], [[2.0, 4.0], [6.0, 8.0]])],
                               "a array<double>, b array<double>, m array<array<double>>")
    ang = vector_angle(F.col("a"), F.col("b"))
    out = df.select(dot("a", "b").alias("d"), ang.alias("g"), vectors_orthogonal(ang).alias("o"),
                    matrix_row_dot(F.col("m"), 0, 1).alias("rd"), matrix_cell(F.col("m"), 1, 0).alias("c"),
                    matrix_elementwise(F.col("m"), F.col("m"), "div").alias("q")).collect()
    assert out[0].d == 0.0 and out[0].g == pytest.approx(math.pi / 2) and out[0].o is True
    assert out[1].g is None and out[1].o is None
    assert out[0].rd == 11.0 and out[0].c == 3.0 and out[0].q == [[1.0, 1.0], [1.0, 1.0]]


def test_matrices_of_unequal_shape_and_zeros(spark):
    from gristmill.functions.arrays import array_shape

    m = spark.createDataFrame([([[1.0, 4.0]], [[0.0, 2.0]], [[1.0]])], "a array<array<double>>, b array<array<double>>, c array<array<double>>")
    assert m.select(matrix_elementwise(F.col("a"), F.col("b"))).first()[0] == [[None, 2.0]]
    with pytest.raises(Exception, match="matrix shapes differ"):
        m.select(matrix_elementwise(F.col("a"), F.col("c"))).collect()
    nested = [[[1, 2], [3, 4], [5, 6]], [[1], [2, 3]], [], [[], []], None]
    rows = spark.createDataFrame([(x,) for x in nested], "v array<array<int>>")
    assert [r[0] for r in rows.select(array_shape(F.col("v"), 2)).collect()] == [[3, 2], [2, None], [0, None], [2, 0], None]


def test_logistic_fit_reaches_the_optimum(spark):
    from gristmill.operators.models import logistic_fit

    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    y = (x @ [2.0, -1.0, 0.0] + rng.normal(size=400) > 0.3).astype(int)
    df = spark.createDataFrame([(*map(float, r), int(k)) for r, k in zip(x, y)], "a double, b double, c double, y int")
    intercept, weights = logistic_fit(df, ["a", "b", "c"], "y", penalty=0.005)
    # At the optimum the gradient of the mean loss plus the penalty is zero.
    error = 1 / (1 + np.exp(-(intercept + x @ weights))) - y
    assert abs(error.mean()) < 1e-6 and np.allclose(x.T @ error / 400 + 0.01 * weights, 0, atol=1e-6)
    assert logistic_fit(df.limit(0), ["a", "b", "c"], "y")[0] == 0


def test_nearest_matches_brute_force(spark):
    rnd = random.Random(9)
    places = [(f"c{i}", round(rnd.uniform(-60, 60), 2), round(rnd.uniform(-170, 170), 2)) for i in range(40)]
    places.append(("c0", places[0][1], places[0][2] + 0.5))  # a namesake at another place
    points = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(300)]
    got = {r.id: (r.city, r.lat, r.lon) for r in join_nearest(
        spark.createDataFrame(points, "id long, point_lat double, point_lon double"),
        spark.createDataFrame(places, "city string, lat double, lon double")).collect()}
    for i, plat, plon in points:
        best = min(places, key=lambda p: (math.hypot(plat - p[1], plon - p[2]), p[0], p[1], p[2]))
        assert got[i] == best


def test_nearest_in_a_dense_town(spark):
    rnd = random.Random(5)
    places = [(f"c{k % 40}", 10 + rnd.randrange(90) / 1e4, 20 + rnd.randrange(90) / 1e4) for k in range(600)]
    points = [(k, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for k in range(30)] + [(99, 10.004, 20.004), (100, None, 3.0), (101, 10.004, 20.004)]
    points_df = spark.createDataFrame(points, "id long, point_lat double, point_lon double")
    got = {r.id: r.distance for r in join_nearest(points_df, spark.createDataFrame(places, "city string, lat double, lon double")).collect()}
    want = {i: min(math.sqrt((a - x) ** 2 + (b - y) ** 2) for _, x, y in places) for i, a, b in points if a is not None}
    assert got == pytest.approx(want)
    assert join_nearest(points_df, spark.createDataFrame([], "city string, lat double, lon double")).count() == 0


def test_opposed_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("gristmill.operators.ranges.GROUP_BITS", 2)  # so that small groups are split too
    rnd = random.Random(6)
    rows = [(k, *(rnd.choice([None, *map(float, range(25))]) for _ in "xy")) for k in range(120)]
    pairs = join_opposed(spark.createDataFrame(rows, "id long, x double, y double"), "id", more="x", less="y")
    want = sorted((a[0], b[0]) for a in rows for b in rows if None not in a + b and a[1] > b[1] and a[2] < b[2])
    assert sorted((r.id_a, r.id_b) for r in pairs.collect()) == want
    assert "NestedLoop" not in (plan := pairs._jdf.queryExecution().toString()) and "Cartesian" not in plan


def test_select_and_filter_helpers(spark):
    from gristmill.operators.select import (case_when, even_sum_else_difference, filter_between, filter_compare, filter_in,
                                            filter_like, filter_multiples, rename_columns, search_nested, search_phrase,
                                            select_columns)

    df = spark.createDataFrame([(1, "Tom", 4), (2, "tim", 6), (3, " Tad", 9), (4, None, None)], "id int, name string, x int")
    assert select_columns(df, [2, "id"]).columns == ["x", "id"]
    assert rename_columns(df, {"x": "score x"}).columns == ["id", "name", "score x"]
    assert sorted(r.id for r in filter_compare(df, "x", ">=", 6).collect()) == [2, 3]
    assert [r.id for r in filter_like(df, "name", "T").collect()] == [1]
    assert sorted(r.id for r in filter_between(df, "x", 4, 6).collect()) == [1, 2]
    assert sorted(r.id for r in filter_in(df, "id", [1, 4]).collect()) == [1, 4]
    assert sorted(r.id for r in filter_multiples(df, "x", 3).collect()) == [2, 3]
    out = case_when(df, "t", [(F.col("x") > 5, "big"), (F.col("x") > 0, "small")], "none").orderBy("id").collect()
    assert [r.t for r in out] == ["small", "big", "big", "none"]
    pairs = spark.createDataFrame([(2, 4), (3, 4)], "a int, b int").select(even_sum_else_difference(F.col("a"), F.col("b")).alias("v"))
    assert [r.v for r in pairs.collect()] == [6, -1]
    docs = spark.createDataFrame(
        [("r1", ["ABDOMINAL PAIN"], [("54", "x")], ("F",)), ("r2", ["PAINFUL"], [("12", "y"), ("54", "z")], None)],
        "id string, reactions array<string>, products array<struct<code string, name string>>, consumer struct<gender string>")
    assert [r.id for r in search_nested(docs, "products.code", "54").orderBy("id").collect()] == ["r1", "r2"]
    assert [r.id for r in search_nested(docs, "consumer.gender", "F").collect()] == ["r1"]
    assert [r.id for r in search_phrase(docs, "reactions", "abdominal pain").collect()] == ["r1"]


def test_join_helpers(spark):
    from gristmill.operators.joins import below_average, complete_keys, join_fanout, join_lookup, join_semi

    pay = spark.createDataFrame([(1, 10.0), (1, 5.0), (2, 7.0)], "c int, amount double")
    rent = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "c int, r string")
    # Brute force: the multiplied total equals the sum over the joined rows.
    want = {r.c: r.s for r in pay.join(rent, "c").groupBy("c").agg(F.sum("amount").alias("s")).collect()}
    assert {r.c: r.amount for r in join_fanout(pay, rent, "c", ["amount"]).collect()} == want
    want = {r.r: r.s for r in pay.join(rent, "c").groupBy("r").agg(F.sum("amount").alias("s")).collect()}
    assert {r.r: r.amount for r in join_fanout(pay, rent, "c", ["amount"], by="r").collect()} == want
    codes = spark.createDataFrame([("54",), ("99",), (None,)], "code string")
    labelled = [r.label for r in join_lookup(codes, "code", {"54": "Vitamins"}, "label").orderBy("code").collect()]
    assert labelled == [None, "Vitamins", "99"]
    dim = spark.createDataFrame([("a",), ("b",)], "k string")
    tot = spark.createDataFrame([("a", 3)], "k string, n long")
    assert sorted(tuple(r) for r in complete_keys(dim, tot, "k").collect()) == [("a", 3), ("b", 0)]
    items = spark.createDataFrame([(1, 0.99), (2, 4.99), (3, 2.99)], "id int, rate double")
    assert sorted(r.id for r in below_average(items, "rate").collect()) == [1]
    assert sorted(r.id for r in join_semi(items, [(spark.createDataFrame([(1,), (2,)], "id int"), "id")]).collect()) == [1, 2]


def test_reshape_helpers(spark):
    from gristmill.operators.reshape import array_to_columns, columns_to_array, columns_to_rows, fold_categories, map_columns, map_groups

    counts = spark.createDataFrame([("Female", 5), ("Male", 4), ("Unknown", 2), ("Other", 1)], "g string, n long")
    assert sorted(tuple(r) for r in fold_categories(counts, "g", ["Female", "Male"], "n").collect()) == [("Female", 5), ("Male", 4), ("Other", 3)]
    wide = spark.createDataFrame([(1, 2.0, 3.0)], "id int, a double, b double")
    assert sorted(tuple(r) for r in columns_to_rows(wide, ["id"], ["a", "b"]).collect()) == [(1, "a", 2.0), (1, "b", 3.0)]
    arr = columns_to_array(wide, ["a", "b"], "v")
    assert array_to_columns(arr, "v", ["a", "b"]).first().asDict() == {"id": 1, "a": 2.0, "b": 3.0}
    assert map_columns(wide, lambda c: c * 2, exclude=["id"]).first().asDict() == {"id": 1, "a": 4.0, "b": 6.0}
    st = spark.createDataFrame([("CA",), ("NY",), ("PR",)], "s string")
    got = [r.g for r in st.select(map_groups(F.col("s"), {"West": ["CA"], "East": ["NY"]}).alias("g")).collect()]
    assert got == ["West", "East", None]


def test_json_response_readers(spark):
    from gristmill.sources.documents import read_json_counts, read_json_records

    # Invented stored responses for the test, including an empty and a broken one.
    bodies = [('{"results": [{"term": "NAUSEA", "count": 3}, {"term": "VOMITING", "count": 1}]}',), ('{"results": []}',),
              ('{"meta": {}}',), ('{"results": [{"term"',)]
    df = spark.createDataFrame(bodies, "body string")
    assert sorted(tuple(r) for r in read_json_counts(df, "body", title=True).collect()) == [("Nausea", 3), ("Vomiting", 1)]
    assert read_json_records(df, "body", "term string").count() == 2


def test_model_helpers(spark):
    from gristmill.operators.models import polynomial_features, predict, regression_metrics, train_test_split

    df = spark.createDataFrame([(float(x), 2.0 * x + 1) for x in range(50)], "x double, y double")
    assert polynomial_features(df, "x", 2).columns == ["x", "y", "x_pow0", "x_pow1", "x_pow2"]
    scored = predict(df, F.col("x"), [1.0, 2.0])
    m = regression_metrics(scored, "y", "prediction").first()
    assert m.mse == pytest.approx(0.0) and m.r2 == pytest.approx(1.0)
    train, test = train_test_split(spark.range(5000).withColumnRenamed("id", "k"), "k")
    assert train.count() + test.count() == 5000 and train.join(test, "k").count() == 0


def test_grouped_positions_match_row_number(spark):
    rnd = random.Random(12)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.randrange(1000), i) for i in range(700)]
    rows += [("hot", 5, 1000 + i) for i in range(600)]  # one group holding a large share, all tied on value
    df = spark.createDataFrame(rows, "g string, v long, id long").repartition(6)
    got = {r.id: r.p for r in with_positions(df, [F.col("v").asc(), F.col("id").asc()], "p", group=["g"]).collect()}
    w = Window.partitionBy("g").orderBy("v", "id")
    want = {r.id: r.p for r in df.select("id", (F.row_number().over(w) - 1).alias("p")).collect()}
    assert got == want


def test_parse_date_any(spark):
    from gristmill.functions.dates import parse_date_any

    df = spark.createDataFrame([("20240131",), ("2024-01-31",), ("1/31/2024",), ("31.01.2024",), (None,)], "t string")
    out = [str(r.d) if r.d else None for r in df.select(parse_date_any(F.col("t")).alias("d")).collect()]
    assert out == ["2024-01-31", "2024-01-31", "2024-01-31", None, None]


def test_small_wrappers(spark):
    from gristmill.functions.arrays import matrix_select
    from gristmill.operators.features import bin_values, parse_dates, parse_numbers

    m = spark.createDataFrame([([[1.0, 2.0], [3.0, 4.0]],)], "m array<array<double>>")
    r = m.select(matrix_select("m", 1, 1).alias("c"), matrix_select("m", row=0).alias("r"), matrix_select("m", column=1).alias("k"),
                 matrix_select("m", 5, 0).alias("out")).first()
    assert (r.c, r.r, r.k, r.out) == (4.0, [1.0, 2.0], [2.0, 4.0], None)
    df = spark.createDataFrame([(" 12.5 ", "20240102", 10), ("", "bad", 30), ("x", None, 5)], "n string, d string, a int")
    out = bin_values(parse_dates(parse_numbers(df, ["n"]), ["d"]), "a", [0, 9, 100], ["young", "old"]).collect()
    assert [r.n for r in out] == [12.5, None, None]
    assert [str(r.d) if r.d else None for r in out] == ["2024-01-02", None, None]
    assert [r.a_bin for r in out] == ["old", "old", "young"]


def test_null_groups_keep_their_rows(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 2.0), ("a", 5.0), ("a", 9.0)], "g string, x double")
    h = grouped_histogram(df, "x", ["g"], 2)
    assert {(r.g, r.bin): r.n for r in h.collect()} == {(None, 1): 1, (None, 2): 1, ("a", 1): 2, ("a", 2): 1}
    shared = grouped_histogram(df, "x", ["g"], 2, shared=True)
    assert sum(r.n for r in shared.collect() if r.g is None) == 2
    d = density_curve(df, "x", "g", 3)
    assert d.filter(F.col("g").isNull()).count() == 3


def test_edge_rows_both_ends(spark):
    from gristmill.operators.order import edge_rows, top_k_resorted

    df = spark.createDataFrame([(i, 10 - i) for i in range(10)], "id int, v int")
    assert [r.id for r in edge_rows(df, ["id"], 3).collect()] == [0, 1, 2]
    assert [r.id for r in edge_rows(df, ["id"], 3, "last").collect()] == [7, 8, 9]
    assert [r.id for r in edge_rows(df, ["id"], 2, "last", ascending=False).collect()] == [1, 0]
    assert [r.id for r in top_k_resorted(df, [F.col("v").desc()], 3, ["id"]).collect()] == [0, 1, 2]


def test_rank_and_map_quantiles_agree(spark):
    from gristmill.operators.aggregate import quantile_iqr

    rnd = random.Random(21)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([None, 5.0, rnd.uniform(0, 100)]), float(rnd.randrange(4))) for _ in range(2000)]
    rows.append(("solo", 7.0, None))  # a group with one value in one column and none in the other
    df = spark.createDataFrame(rows, "g string, x double, y double")
    def key(r):
        return (r.g, r.measure)

    a = {key(r): tuple(r) for r in describe(df, ["x", "y"], ["g"], method="rank").collect()}
    b = {key(r): tuple(r) for r in describe(df, ["x", "y"], ["g"], method="map").collect()}
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert x == y or (isinstance(x, float) and x == pytest.approx(y))
    qa = {r.measure: (r.q1, r.q3) for r in quantile_iqr(df, ["x", "y"]).collect()}
    qb = {r.measure: (r.q1, r.q3) for r in quantile_iqr(df, ["x", "y"], method="map").collect()}
    assert qa.keys() == qb.keys()
    for m in qa:
        assert qa[m] == pytest.approx(qb[m])


def test_fill_missing_replaces_only_missing(spark):
    from gristmill.operators.features import fill_missing

    df = spark.createDataFrame([(" a ", None), ("  ", 2.0), (None, None)], "t string, x double")
    out = fill_missing(df, {"t": "Unknown", "x": 0.0}).collect()
    assert [(r.t, r.x) for r in out] == [(" a ", 0.0), ("Unknown", 2.0), ("Unknown", 0.0)]


def test_timestamps_ignore_the_session_zone(spark):
    from gristmill.functions.dates import parse_timestamp

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2013-03-10 02:30:00",), ("not a time",)], "t string")
        out = [r.ts for r in df.select(parse_timestamp(F.col("t")).alias("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert str(out[0]) == "2013-03-10 02:30:00" and out[1] is None

"""Jobs whose result SQL cannot state exactly, checked against brute-force
computations on collected rows (small scales), and against their laws."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gristmill.plans import adverse_reports, bottles, cells, events, film_rental, listings, loans, temperatures, vectors
from gristmill.sources.schemas import CELL_FEATURES
from gristmill.sources.tables import read_table


@pytest.fixture(scope="module")
def clean_bottles(spark, sf_mid):
    return bottles.bottle_clean(spark, sf_mid).toPandas()


def test_quartic_fit_matches_numpy(spark, sf_mid, clean_bottles):
    got = bottles.salinity_temp_quartic_fit(spark, sf_mid).orderBy("power").toPandas()
    s, t = clean_bottles["r_salinity"].to_numpy(), clean_bottles["r_temp"].to_numpy()
    z = (s - s.mean()) / s.std()
    coef = np.polynomial.polynomial.polyfit(z, t, 4)
    assert np.allclose(got["coefficient"], coef, rtol=1e-6, atol=1e-8)
    mse = np.mean((t - np.polynomial.polynomial.polyval(z, coef)) ** 2)
    assert np.allclose(got["mse"], mse, rtol=1e-6)


def test_quartic_predictions_law(spark, sf_mid):
    preds = bottles.quartic_temperature_predictions(spark, sf_mid)
    mse = bottles.salinity_temp_quartic_fit(spark, sf_mid).first()["mse"]
    assert preds.agg(F.avg(F.col("residual") ** 2)).first()[0] == pytest.approx(mse, rel=1e-9)


def test_regression_comparison_laws(spark, sf_mid, clean_bottles):
    got = {(r.model, r.split): r for r in bottles.regression_comparison(spark, sf_mid).collect()}
    assert got[("linear", "train")].n + got[("linear", "test")].n == len(clean_bottles)
    assert got[("quartic", "train")].mse <= got[("linear", "train")].mse + 1e-12
    # Brute force: scaler and fits on the training rows only.
    split = {r.btl_id: r.split for r in bottles.bottle_train_test_split(spark, sf_mid).collect()}
    df = clean_bottles.assign(split=clean_bottles["btl_id"].map(split))
    tr = df[df.split == "train"]
    xs = (df["r_salinity"] - tr["r_salinity"].mean()) / tr["r_salinity"].std(ddof=0)
    ys = (df["r_temp"] - tr["r_temp"].mean()) / tr["r_temp"].std(ddof=0)
    for model, deg in (("linear", 1), ("quartic", 4)):
        c = np.polynomial.polynomial.polyfit(xs[df.split == "train"], ys[df.split == "train"], deg)
        for part in ("train", "test"):
            m = df.split == part
            mse = np.mean((ys[m] - np.polynomial.polynomial.polyval(xs[m], c)) ** 2)
            assert got[(model, part)].mse == pytest.approx(mse, rel=1e-6)
            assert got[(model, part)].r2 == pytest.approx(1 - mse / ys[m].var(ddof=0), rel=1e-6)


def test_split_is_repeatable(spark, sf_mid):
    a = {r.btl_id: r.split for r in bottles.bottle_train_test_split(spark, sf_mid).collect()}
    b = {r.btl_id: r.split for r in bottles.bottle_train_test_split(spark, sf_mid).collect()}
    assert a == b and set(a.values()) <= {"train", "test"}


def test_pca_scores_and_variance_match_numpy(spark, sf_mid):
    pdf = read_table(spark, sf_mid, "cell_sample").toPandas().sort_values("sample_id")
    x = pdf[list(CELL_FEATURES)].to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    vals, vecs = np.linalg.eigh(np.corrcoef(x, rowvar=False))
    order = np.argsort(-vals)
    vals, vecs = vals[order], vecs[:, order]
    for k in range(2):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    want = z @ vecs[:, :2]
    got = cells.cell_pca_scores(spark, sf_mid).toPandas().sort_values("sample_id")
    assert np.allclose(got[["pc1", "pc2"]].to_numpy(), want, atol=1e-8)
    assert list(got["label"]) == list(pdf["label"])
    assert abs(got["pc1"].mean()) < 1e-9 and abs(np.corrcoef(got["pc1"], got["pc2"])[0, 1]) < 1e-8
    ratios = cells.cell_pca_variance(spark, sf_mid).orderBy("component").toPandas()["explained_ratio"]
    assert np.allclose(ratios, vals[:2] / vals.sum())


def _label(term: str) -> str:
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[:1].upper() + m.group(0)[1:].lower(), term)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reaction_labels_match_python(spark, folder):
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), folder)
    raw = read_table(spark, path, "adverse_report").select("report_number", "reactions").toPandas()
    want: dict[str, set] = {}
    for rn, terms in zip(raw["report_number"], raw["reactions"]):
        for t in terms if terms is not None else []:
            if t is not None:
                want.setdefault(_label(t), set()).add(rn)
    got = {r.label: r.reports for r in adverse_reports.reaction_label_counts(spark, path).collect()}
    assert got == {k: len(v) for k, v in want.items()}


def _indicators(table: pd.DataFrame, clean: pd.DataFrame) -> None:
    """Each categorical column of ``clean`` has a 0/1 column in ``table`` for each of its levels."""
    clean = clean.set_index("loan_id").loc[table["loan_id"]].reset_index()
    for c in loans.ONE_HOT:
        assert c not in table
        for level in clean[c].unique():
            assert (table[f"{c}_{level}"].to_numpy() == (clean[c] == level).to_numpy()).all()


def test_loan_one_hot(spark, sf_mid):
    table, clean = loans.loan_one_hot(spark, sf_mid).toPandas(), loans.loan_clean(spark, sf_mid).toPandas()
    assert len(table) == len(clean) and len(table.columns) == len(clean.columns) - len(loans.ONE_HOT) + clean[loans.ONE_HOT].nunique().sum()
    _indicators(table, clean)


def test_loan_features_are_written_with_their_statistics(spark, sf_mid, tmp_path):
    feats = loans.loan_features(spark, sf_mid, str(tmp_path / "out")).toPandas()
    clean = loans.loan_clean(spark, sf_mid).toPandas()
    _indicators(feats, clean)
    for c in loans.LABEL_ENCODED:
        codes = {v: k for k, v in enumerate(sorted(clean[c].unique()))}
        assert (feats[f"{c}_code"] == feats[c].map(codes)).all()
    r = spark.read.parquet(str(tmp_path / "out" / "correlations")).toPandas().pivot(index="a", columns="b", values="r")
    assert np.allclose(r.loc[loans.MEASURES, loans.MEASURES], clean[loans.MEASURES].corr(), atol=1e-9)
    amounts = spark.read.parquet(str(tmp_path / "out" / "amounts_by_region")).toPandas()
    assert (amounts.groupby("region")["loans"].sum() == feats.groupby("region").size()).all()


def test_diagnosis_predictions(spark, sf_mid):
    got = cells.diagnosis_predictions(spark, sf_mid).toPandas().set_index("sample_id")
    data = read_table(spark, sf_mid, "cell_sample").toPandas().set_index("sample_id").loc[got.index]
    x, y = data[list(CELL_FEATURES)].to_numpy(), data["label"].to_numpy()
    train = (got["split"] == "train").to_numpy()
    z = np.column_stack([np.ones(len(x)), (x - x[train].mean(0)) / x[train].std(0)])
    b, penalty = np.zeros(z.shape[1]), np.r_[0, np.full(x.shape[1], 2 * cells.PENALTY)]
    for _ in range(50):  # Newton's method on the training rows
        p = 1 / (1 + np.exp(-z[train] @ b))
        curve = (z[train].T * (p * (1 - p))) @ z[train] / train.sum() + np.diag(penalty)
        b -= np.linalg.solve(curve, z[train].T @ (p - y[train]) / train.sum() + penalty * b)
    assert np.allclose(got["probability"], 1 / (1 + np.exp(-z @ b)), atol=1e-4)
    assert ((got["diagnosis"] == "Malignant") == (y == 1)).all() and ((got["predicted"] == "Malignant") == (got["probability"] >= 0.5)).all()
    assert cells.diagnosis_predictions(spark, sf_mid, fraction=0.0).filter("probability <> 0.5").count() == 0


def test_regression_comparison_without_bottles(spark, sf_small, tmp_path):
    read_table(spark, sf_small, "bottle").limit(0).write.parquet(str(tmp_path / "bottle.parquet"))
    assert bottles.regression_comparison(spark, str(tmp_path)).count() == 0


def test_embedding_columns(spark, sf_small, tmp_path):
    rows = [(1, [1.0, 2.0, 3.0], 0), (2, [4.0], 1), (3, [], 1), (4, None, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {tuple(r) for r in vectors.embedding_columns(spark, str(tmp_path)).collect()}
    assert got == {(1, 0, 1.0, 2.0, 3.0), (2, 1, 4.0, None, None), (3, 1, None, None, None), (4, None, None, None, None)}
    wide, long = vectors.embedding_columns(spark, sf_small).toPandas(), read_table(spark, sf_small, "embeddings").toPandas()
    assert np.array_equal(wide.sort_values("vec_id").iloc[:, 2:].to_numpy(), np.stack(long.sort_values("vec_id")["embedding"]))


def test_event_properties_are_cleaned(spark, tmp_path):
    # Invented properties, some of them no JSON objects.
    props = ['{"k": " (1.50) ", "l": [1], "m": null, "n": "()", "o": "x", "p": {"q": 1}}', '{"k": -2, "o": true, "a b": "1e3"}', '{"k": 7', "[1]", None, '{"K": 1} x']
    rows = [("a", p) for p in props] + [(None, '{"k": "05"}')]
    spark.createDataFrame(rows, "event_type string, props string").write.parquet(str(tmp_path / "events.parquet"))
    got = {tuple(r) for r in events.event_property_profile(spark, str(tmp_path)).collect()}
    assert got == {("a", "k", 2, 2 / 6, 2, -2.0, -0.25, 1.5), ("a", "o", 2, 2 / 6, 0, None, None, None), ("a", "a b", 1, 1 / 6, 0, None, None, None),
                   (None, "k", 1, 1.0, 1, 5.0, 5.0, 5.0)}


def test_climate_profile_counts_agree(spark, sf_mid):
    prof = temperatures.climate_profile(spark, sf_mid).toPandas()
    fill = temperatures.temperature_gap_fill(spark, sf_mid).toPandas()
    rows = prof[(prof.section == "gap_fill") & (prof.metric == "rows")].set_index("station_id")["value"]
    filled = prof[(prof.section == "gap_fill") & (prof.metric == "filled")].set_index("station_id")["value"]
    assert (rows == fill.groupby("station_id").size().astype(float)).all()
    assert (filled == fill.groupby("station_id")["filled"].sum().astype(float)).all()


def test_overviews_agree_with_their_parts(spark, sf_mid):
    vol = adverse_reports.report_volume(spark, sf_mid).toPandas()
    peaks = adverse_reports.peak_report_days(spark, sf_mid).toPandas()
    got = vol[vol.section == "peak_days"].set_index("key")["value"].sort_index()
    assert list(got) == list(peaks.set_index(peaks["day"].astype(str))["reports"].sort_index().astype(float))
    prof = listings.listing_profile(spark, sf_mid).toPandas()
    box = listings.price_box_stats(spark, sf_mid).toPandas().set_index("segment")
    for seg in ("all", "under_50"):
        q1 = prof[(prof.section == "price_box") & (prof.segment == seg) & (prof.metric == "q1")]["value"].iloc[0]
        assert (pd.isna(q1) and pd.isna(box.loc[seg, "q1"])) or q1 == pytest.approx(box.loc[seg, "q1"])
    cohort = adverse_reports.reaction_cohort_profile(spark, sf_mid).toPandas()
    yo = adverse_reports.year_outcome_counts(spark, sf_mid).toPandas()
    assert cohort[cohort.section == "year_outcome"]["value"].sum() == yo["reports"].sum()


def test_split_models_stay_close_to_full_fits(spark):
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), "sf0.1")
    clean = bottles.bottle_clean(spark, path).toPandas()
    comp = {(r.model, r.split): r.mse for r in bottles.regression_comparison(spark, path).collect()}
    s, t = clean["r_salinity"].to_numpy(), clean["r_temp"].to_numpy()
    x, y = (s - s.mean()) / s.std(), (t - t.mean()) / t.std()
    for model, deg in (("linear", 1), ("quartic", 4)):
        c = np.polynomial.polynomial.polyfit(x, y, deg)
        full = np.mean((y - np.polynomial.polynomial.polyval(x, c)) ** 2)
        for part in ("train", "test"):
            assert abs(comp[(model, part)] / full - 1) <= 0.05


def test_component_map_counts_every_sample(spark, sf_small):
    from collections import Counter
    from math import floor

    from gristmill.plans import cells

    names = {0: "Benign", 1: "Malignant"}
    want = Counter((names[r.label], floor(r.pc1 + 0.5), floor(r.pc2 + 0.5)) for r in cells.cell_pca_scores(spark, sf_small).collect())
    got = {(r.diagnosis, r.pc1_cell, r.pc2_cell): r.samples for r in cells.component_map_by_diagnosis(spark, sf_small).collect()}
    assert got == want


def test_age_histogram_by_gender_adds_up(spark, odd_dir):
    from gristmill.plans import adverse_reports

    box = {r.gender: r.n for r in adverse_reports.age_by_gender_box(spark, odd_dir).collect()}
    bins = adverse_reports.age_histogram_by_gender(spark, odd_dir).groupBy("gender").sum("reports").collect()
    assert {r[0]: r[1] for r in bins} == box


def test_film_pairs_get_as_many_tasks_as_they_need(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(film_rental, "PAIRS_PER_TASK", 2)
    spark.createDataFrame([(k, f"Film {k}") for k in range(12)], "film_id long, title string").write.parquet(str(tmp_path / "film.parquet"))
    # One customer rented all films, another the first two.
    rentals = [(k, k % 12, k // 12) for k in range(14)]
    rentals = spark.createDataFrame(rentals, "rental_id long, film_id long, customer_id long")
    rentals.selectExpr("*", "timestamp'2024-01-01' AS updated_at").write.parquet(str(tmp_path / "rental.parquet"))
    got = film_rental.films_rented_together(spark, str(tmp_path), k=1)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[a#\d+L, b#\d+L\], 34\b", plan)
    best = {r.film_id: (r.other_id, r.common, r.similarity) for r in got.collect()}
    assert best == {0: (1, 2, 1.0), 1: (0, 2, 1.0), **{k: (2 if k > 2 else 3, 1, 1.0) for k in range(2, 12)}}


def test_film_pairs_are_ranked_where_they_are_counted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(film_rental, "PAIRS_PER_TASK", 3)
    film = [(k, f"Film {k}") for k in range(9)]
    spark.createDataFrame(film, "film_id long, title string").write.parquet(str(tmp_path / "film.parquet"))
    # All rented film 0, so its pairs are counted by several tasks; rentals of film 9, which is unknown, and those
    # without a customer, who count as one, are there too.
    feed = [(c, f) for c in range(8) for f in {0, 1 + c, 1 + c * c % 8, 1 + c // 2}] + [(None, 2), (None, 3), (1, 9), (1, 2)]
    rows = [(k, f, c) for k, (c, f) in enumerate(feed)]
    rentals = spark.createDataFrame(rows, "rental_id long, film_id long, customer_id long")
    rentals.selectExpr("*", "timestamp'2024-01-01' AS updated_at").write.parquet(str(tmp_path / "rental.parquet"))
    got = film_rental.films_rented_together(spark, str(tmp_path), k=2)

    # What leaves the tasks that count are the best of each film, not all pairs.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"WindowGroupLimit .*row_number\(\), 2, Partial", plan)
    renters = {f: {c for c, g in feed if g == f} for f, _ in film}
    want = set()
    for f, mine in renters.items():
        alike = [(-len(mine & other) / len(mine | other), g) for g, other in renters.items() if g != f and mine & other]
        want |= {(f, n, g, f"Film {g}", len(mine & renters[g]), -s) for n, (s, g) in enumerate(sorted(alike)[:2], 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_film_pairs_without_rentals(spark, tmp_path):
    spark.createDataFrame([(1, "Film 1")], "film_id long, title string").write.parquet(str(tmp_path / "film.parquet"))
    rentals = spark.createDataFrame([], "rental_id long, film_id long, customer_id long, updated_at timestamp")
    rentals.write.parquet(str(tmp_path / "rental.parquet"))
    assert film_rental.films_rented_together(spark, str(tmp_path)).count() == 0


def test_report_replies_are_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def fetched(body):
        computed.add(1)
        return body

    # Invented replies: one report comes twice, one has no number, one reply breaks off and one is missing.
    bodies = ['{"results": [{"report_number": "a", "products": [{"role": "SUSPECT", "name_brand": "oat bar"}, null]}, {"products": []}]}',
              '{"results": [{"report_number": "a", "products": [{"role": "SUSPECT", "name_brand": "oat bar"}, null]}, null, {"report_number": "b"}]}',
              '{"results": [{"report_number": "c", "prod', None]
    replies = spark.createDataFrame([(f"2024010{k}", b) for k, b in enumerate(bodies)], "date_created string, body string")
    replies = replies.withColumn("body", F.udf(fetched, "string").asNondeterministic()("body"))
    got = adverse_reports.ingest_report_replies(replies, str(tmp_path / "out")).collect()
    assert computed.value == len(bodies) and not replies.storageLevel.useDisk
    assert [tuple(r) for r in got] == [("a", 0, "Suspect", "Oat Bar", None, None)]
    table = lambda name: spark.read.parquet(str(tmp_path / "out" / name))
    assert {tuple(r) for r in table("broken").collect()} == {("20240102", bodies[2]), ("20240103", None)}
    assert sorted(r.report_number for r in table("report").collect()) == ["a", "b"]

    # What the caller cached stays cached.
    kept = spark.createDataFrame([("20240101", bodies[0])], "date_created string, body string").cache()
    adverse_reports.ingest_report_replies(kept, str(tmp_path / "again"))
    assert kept.storageLevel.useMemory
    kept.unpersist()

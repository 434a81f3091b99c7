"""Physical-plan properties: no Python evaluation anywhere, filters pushed
into the Parquet scan, and only the needed columns read."""

from __future__ import annotations

import pytest

from gristmill.plans import adverse_reports, bottles, cells, film_rental, game_purchases, listings, loans, temperatures, weather
from tests.test_reference_sql import CASES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_CASES = [c for c in CASES if "stream" not in c[0] and c[0] != "rental_current_state"]


@pytest.mark.parametrize("name,fn", [(c[0], c[1]) for c in BATCH_CASES], ids=[c[0] for c in BATCH_CASES])
def test_no_python_evaluation(spark, sf_small, name, fn):
    plan = _plan(fn(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_prefix_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(film_rental.names_by_prefix(spark, sf_small))
    assert "PushedFilters: [IsNotNull(last_name), StringStartsWith(last_name,T)]" in plan


def test_return_window_reaches_the_scan(spark, sf_small):
    plan = _plan(film_rental.returns_in_period(spark, sf_small))
    # Plan metadata is cut at 100 characters, so the pushed range shows as its prefix.
    assert "PushedFilters: [IsNotNull(return_date), GreaterThanOr" in plan


def test_rental_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(film_rental.category_sales(spark, sf_small, publish_as=None, export_to=False))
    scans = [line for line in plan.splitlines() if "rental.parquet" in line]
    assert scans and all("ReadSchema: struct<rental_id:bigint,film_id:bigint,updated_at:timestamp_ntz>" in s for s in scans)


def test_status_counts_scan_is_pruned(spark, sf_small):
    plan = _plan(film_rental.return_status_counts(spark, sf_small, publish_as=None, export_to=False))
    scans = [line for line in plan.splitlines() if "rental.parquet" in line]
    assert scans and all("customer_id" not in s and "staff_id" not in s for s in scans)


def test_term_counts_read_only_their_array(spark, sf_small):
    plan = _plan(adverse_reports.reaction_term_counts(spark, sf_small))
    scans = [line for line in plan.splitlines() if "adverse_report.parquet" in line]
    assert scans and all("products" not in s and "consumer" not in s for s in scans)


def test_modules_expose_jobs():
    for mod in (adverse_reports, bottles, cells, film_rental, game_purchases, listings, loans, temperatures, weather):
        assert mod.__doc__

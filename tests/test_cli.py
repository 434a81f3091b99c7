"""The job registry and command line."""

from __future__ import annotations

from gristmill.__main__ import main
from gristmill.jobs import all_jobs, run_job


def test_registry_holds_every_kind_of_job():
    jobs = all_jobs()
    for name in ("category_sales", "reaction_term_counts", "temperature_gap_fill", "cell_pca_scores",
                 "nearest_place", "loan_features", "rental_current_state", "station_daily_stream"):
        assert name in jobs


def test_run_job_by_name(spark, sf_small):
    assert run_job(spark, "catalog_by_category", sf_small).count() > 0


def test_list_command(capsys):
    assert main(["list"]) == 0
    assert "category_sales" in capsys.readouterr().out


def test_every_job_explains_itself():
    missing = [name for name, fn in all_jobs().items() if not (fn.__doc__ or "").strip()]
    assert missing == []

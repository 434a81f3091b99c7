"""Registry of the library's end-to-end jobs by name.

Every job takes ``(spark, data_dir)`` plus optional keyword parameters and
returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gristmill.plans import adverse_reports, bottles, cells, events, film_rental, game_purchases, listings, loans, temperatures, vectors, weather
from gristmill.streaming import jobs as streams

_MODULES = [film_rental, game_purchases, listings, loans, adverse_reports, weather, temperatures, bottles, cells, events, vectors]
_STREAMS = ["rental_current_state", "rental_daily_stream", "report_stream_daily", "station_daily_stream"]


def _is_job(fn) -> bool:
    code = getattr(fn, "__code__", None)
    return bool(code) and code.co_varnames[:2] == ("spark", "data_dir") and not fn.__name__.startswith("_")


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Job name -> function, for every public ``(spark, data_dir, ...)`` job."""
    jobs: dict[str, Callable[..., DataFrame]] = {}
    for mod in _MODULES:
        for name in sorted(vars(mod)):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and _is_job(fn):
                jobs[name] = fn
    for name in _STREAMS:
        jobs[name] = getattr(streams, name)
    return jobs


def run_job(spark: SparkSession, name: str, data_dir: str, **params) -> DataFrame:
    """Run one job by name."""
    return all_jobs()[name](spark, data_dir, **params)

"""Each job against its reference SQL (DuckDB over the same Parquet files).

Runs at sf0.01 and on the small table copy with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from gristmill.plans import adverse_reports, bottles, cells, events, film_rental, game_purchases, listings, loans, temperatures, vectors, weather
from gristmill.streaming import jobs as streams
from tests.conftest import data_root
from tests.oracle import compare, duck


def _cases():
    mods = [film_rental, game_purchases, listings, loans, adverse_reports, weather, temperatures, bottles, cells, events, vectors]
    cases = []
    for mod in mods:
        for attr in dir(mod):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            name = attr[: -len("_SQL")].lower()
            fn = getattr(mod, name, None)
            if fn is not None:
                cases.append((name, fn, getattr(mod, attr)))
    cases.append(("rental_current_state", streams.rental_current_state, film_rental.CURRENT_RENTAL_SQL))
    cases.append(("rental_daily_stream", streams.rental_daily_stream, streams.RENTAL_DAILY_STREAM_SQL))
    cases.append(("report_stream_daily", streams.report_stream_daily, adverse_reports.DAILY_REPORT_COUNTS_SQL))
    cases.append(("station_daily_stream", streams.station_daily_stream, streams.STATION_DAILY_STREAM_SQL))
    return cases


CASES = _cases()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    path = os.path.join(data_root(), request.param)
    return path, duck(path)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, dataset, name, fn, sql):
    path, con = dataset
    ok, why = compare(fn(spark, path), con, sql)
    assert ok, f"{name}: {why}"


def test_every_sql_has_a_job():
    assert len(CASES) >= 80

"""File sinks: exact CSV round trips, per-key datasets and published views."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from gristmill.plans import film_rental, game_purchases, listings
from gristmill.sources.files import read_csv, write_csv
from gristmill.sources.schemas import GAME_PURCHASE
from gristmill.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, repr(v)) for v in t))


def test_csv_round_trip_with_awkward_text(spark):
    # Invented item names for the test, with separators, quotes and line breaks.
    rows = [(1, "a,b", 9, "Male", 7, 'say "hi"', 0.1 + 0.2), (2, " pad ", 30, "Other", 8, "line\nbreak", 1e-300),
            (3, "x", 40, "Female", 9, "", 12345678.123456789), (4, "y", 41, "Female", 9, None, -0.0)]
    df = spark.createDataFrame(rows, GAME_PURCHASE)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "csv")
    write_csv(df, path)
    back = read_csv(spark, path, GAME_PURCHASE)
    assert _rows(back) == _rows(df)


def test_purchases_round_trip_job(spark, sf_mid):
    got = game_purchases.purchases_csv_round_trip(spark, sf_mid)
    assert _rows(got) == _rows(read_table(spark, sf_mid, "game_purchase"))


def test_room_partitions_read_one_type_and_overwrite(spark, odd_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "rooms")
    listing = read_table(spark, odd_dir, "listing")
    listings.listing_room_partitions(spark, odd_dir, path)
    back = listings.listing_room_partitions(spark, odd_dir, path)  # written twice: replaced, not doubled
    assert _rows(back) == _rows(listing)
    for (room,) in listing.select("room_type").distinct().collect():
        one = listings.listings_of_room_type(spark, path, room)
        want = listing.filter(F.col("room_type").isNull() if room is None else F.col("room_type") == room)
        assert _rows(one) == _rows(want)


def test_category_sales_publishes_and_exports(spark, sf_small):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "sales")
    out = film_rental.category_sales(spark, sf_small, publish_as="category_sales_view", export_to=path)
    assert _rows(spark.table("category_sales_view")) == _rows(out)
    back = spark.read.option("header", True).csv(path)
    assert back.columns == ["category", "total_rentals", "total_sales"]
    assert back.count() == out.count()


def test_payment_ingest_partitions_every_payment(spark, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "payments")
    accepted = film_rental.payment_ingest(spark, odd_dir, out)
    quarantine = film_rental.payment_quarantine(spark, out)
    distinct = read_table(spark, odd_dir, "payment").select("payment_id").distinct().count()
    assert accepted.count() + quarantine.count() == distinct
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    assert accepted.select("payment_id").distinct().count() == accepted.count()


def test_cheap_films_both_forms_agree(spark, odd_dir):
    a = film_rental.cheap_rented_films(spark, odd_dir, "subquery")
    b = film_rental.cheap_rented_films(spark, odd_dir, "join")
    assert _rows(a) == _rows(b)


def test_report_normalize_child_tables(spark, odd_dir):
    from gristmill.plans import adverse_reports

    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "reports")
    report = adverse_reports.report_normalize(spark, odd_dir, out)
    raw = read_table(spark, odd_dir, "adverse_report").toPandas().drop_duplicates("report_number")
    assert report.count() == len(raw)  # reports with empty arrays are kept
    want_reactions = sorted((rn, i, t) for rn, arr in zip(raw.report_number, raw.reactions) for i, t in enumerate(arr))
    got_reactions = sorted(tuple(r) for r in spark.read.parquet(f"{out}/reaction").collect())
    assert [(a, b, c) for a, b, c in got_reactions] == want_reactions
    want_products = sorted((rn, i, p["industry_code"] or "") for rn, arr in zip(raw.report_number, raw.products) for i, p in enumerate(arr))
    got_products = sorted((r.report_number, r.position, r.industry_code or "") for r in spark.read.parquet(f"{out}/product").collect())
    assert got_products == want_products
    n_out = spark.read.parquet(f"{out}/outcome").count()
    assert n_out == sum(len(a) for a in raw.outcomes)


def test_weather_outputs_split_every_reply(spark, odd_dir):
    from gristmill.plans import weather

    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "weather")
    rows = weather.weather_extract(spark, odd_dir, out)
    accepted = read_csv(spark, f"{out}/accepted")
    rejected = spark.read.parquet(f"{out}/rejected")
    assert accepted.count() == rows.filter("accepted").count()
    assert rejected.count() == rows.filter("NOT accepted").count()
    assert accepted.count() + rejected.count() == read_table(spark, odd_dir, "weather_reply").count()
    assert rows.filter("NOT accepted").filter(F.col("city").isNotNull() | F.col("lat").isNotNull()).count() == 0

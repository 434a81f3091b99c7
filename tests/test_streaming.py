"""Streaming jobs: several micro-batches, rows arriving late and out of
order, and a restart from the checkpoint, all give the batch answer."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from gristmill.operators.changes import latest_by
from gristmill.plans import adverse_reports
from gristmill.sources.schemas import RENTAL
from gristmill.sources.tables import read_table
from gristmill.streaming import jobs
from gristmill.streaming.upsert import append_changes, open_table, publish


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, repr(v)) for v in t))


def _split_feed(spark, src_dir, name, parts, dest):
    """Copy a table into ``dest/<name>.parquet`` as ``parts`` appended files,
    in a shuffled order so older rows arrive after newer ones."""
    df = read_table(spark, src_dir, name).withColumn("_part", F.pmod(F.xxhash64(*[F.col(c) for c in read_table(spark, src_dir, name).columns[:2]]), F.lit(parts)))
    folder = os.path.join(dest, f"{name}.parquet")
    chunks = [df.filter(F.col("_part") == p).drop("_part") for p in reversed(range(parts))]
    return folder, chunks


def test_current_state_over_batches_and_restart(spark, sf_small):
    dest = tempfile.mkdtemp(prefix="run-")
    folder, chunks = _split_feed(spark, sf_small, "rental", 4, dest)
    # Film table beside the feed so the folder is a complete data directory.
    read_table(spark, sf_small, "film").write.parquet(os.path.join(dest, "film.parquet"))
    out = os.path.join(dest, "state")
    for c in chunks[:2]:
        c.coalesce(1).write.mode("append").parquet(folder)
    jobs.rental_current_state(spark, dest, out_dir=out, files_per_batch=1)
    for c in chunks[2:]:
        c.coalesce(1).write.mode("append").parquet(folder)
    got = jobs.rental_current_state(spark, dest, out_dir=out, files_per_batch=1)  # resumes from the checkpoint
    want = latest_by(read_table(spark, sf_small, "rental"), ["rental_id"], "updated_at")
    assert _rows(got) == _rows(want)

    daily_out = os.path.join(dest, "daily")
    got_daily = jobs.rental_daily_stream(spark, dest, out_dir=daily_out, files_per_batch=1)
    film = read_table(spark, sf_small, "film")
    rental = read_table(spark, sf_small, "rental")
    first = rental.groupBy("rental_id").agg(F.min_by(F.struct("film_id", "rental_date"), "updated_at").alias("r")).select("rental_id", "r.*")
    want_daily = first.join(film, "film_id").groupBy(F.to_date("rental_date").alias("rental_day"), "category").agg(
        F.count(F.lit(1)).alias("rentals"))
    assert _rows(got_daily) == _rows(want_daily)


def _publish(spark, folder):
    return publish(spark, folder, RENTAL, ["rental_id"], "updated_at")


def test_merge_is_order_free_and_idempotent(spark, sf_small):
    rental = read_table(spark, sf_small, "rental")
    parts = [rental.filter(F.pmod(F.col("rental_id"), F.lit(3)) == i) for i in range(3)]
    a, b = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for folder, batches in ((a, parts), (b, [*reversed(parts), *parts])):
        open_table(spark, folder, RENTAL)
        for n, part in enumerate(batches):
            append_changes(part, n, folder, ["rental_id"], "updated_at")
    assert _rows(_publish(spark, a)) == _rows(_publish(spark, b)) == _rows(latest_by(rental, ["rental_id"], "updated_at"))


def _files(folder):
    """Data files and when they were written."""
    return {p: os.stat(p).st_mtime_ns for top, _, names in os.walk(folder) for n in names if n.endswith(".parquet")
            for p in [os.path.join(top, n)]}


def test_crashes_lose_and_repeat_nothing(spark, sf_small):
    rental = read_table(spark, sf_small, "rental")
    first, second = (rental.filter(F.pmod(F.col("rental_id"), F.lit(2)) == i) for i in range(2))
    folder = tempfile.mkdtemp(prefix="run-")
    open_table(spark, folder, RENTAL)
    assert _rows(_publish(spark, folder)) == []
    os.makedirs(os.path.join(folder, "changes", "batch=0", "_temporary", "0"))  # stopped while writing
    append_changes(first.limit(20), 0, folder, ["rental_id"], "updated_at")  # stopped after a part of the files
    append_changes(first, 0, folder, ["rental_id"], "updated_at")
    assert _rows(_publish(spark, folder)) == _rows(latest_by(first, ["rental_id"], "updated_at"))

    before = _files(folder)
    append_changes(second, 1, folder, ["rental_id"], "updated_at")
    second.limit(5).write.parquet(os.path.join(folder, "merged", "unfinished"))  # stopped while publishing
    want = _rows(latest_by(rental, ["rental_id"], "updated_at"))
    assert _rows(_publish(spark, folder)) == want
    assert _rows(_publish(spark, folder)) == want
    after = _files(folder)
    assert all(after[p] == t for p, t in before.items())


def test_report_stream_equals_batch_counts(spark, sf_small):
    dest = tempfile.mkdtemp(prefix="run-")
    folder, chunks = _split_feed(spark, sf_small, "adverse_report", 3, dest)
    for c in chunks:
        c.coalesce(1).write.mode("append").parquet(folder)
    got = jobs.report_stream_daily(spark, dest, out_dir=os.path.join(dest, "out"), files_per_batch=1)
    assert _rows(got) == _rows(adverse_reports.daily_report_counts(spark, sf_small))


def test_station_stream_equals_batch_means(spark, sf_small):
    dest = tempfile.mkdtemp(prefix="run-")
    folder, chunks = _split_feed(spark, sf_small, "temp_reading", 3, dest)
    for c in chunks:
        c.coalesce(1).write.mode("append").parquet(folder)
    got = jobs.station_daily_stream(spark, dest, out_dir=os.path.join(dest, "out"), files_per_batch=1)
    r = read_table(spark, sf_small, "temp_reading")
    want = r.groupBy("station_id", F.to_date(F.to_timestamp("reading_time")).alias("day")).agg(
        F.count("temp_k").alias("readings"), F.avg("temp_k").alias("mean_k"))
    g = {(x.station_id, x.day): (x.readings, x.mean_k) for x in got.collect()}
    w = {(x.station_id, x.day): (x.readings, x.mean_k) for x in want.collect()}
    assert g.keys() == w.keys()
    for k, (n, m) in w.items():
        assert g[k][0] == n and (m is None and g[k][1] is None or abs(g[k][1] - m) < 1e-9)


def _batches(folder):
    return {int(n.removeprefix("batch=")) for n in os.listdir(os.path.join(folder, "changes")) if n.startswith("batch=")} - {-1}


def test_small_files_share_a_batch_and_no_state_is_kept(spark):
    dest = tempfile.mkdtemp(prefix="run-")
    films = [(1, "Drama"), (2, None)]
    spark.createDataFrame(films, "film_id long, category string").write.parquet(os.path.join(dest, "film.parquet"))

    def arrive(*rentals):
        rows = spark.createDataFrame(rentals, "rental_id long, film_id long, day string")
        rows = rows.select("rental_id", "film_id", F.to_timestamp("day").alias("rental_date"))
        rows.coalesce(1).write.mode("append").parquet(os.path.join(dest, "rental.parquet"))

    def counted():
        return {(str(r.rental_day), r.category): r.rentals for r in jobs.rental_daily_stream(spark, dest, out_dir=out).collect()}

    out = os.path.join(dest, "daily")
    for batch in ([(1, 1, "2024-01-01"), (2, 1, "2024-01-01")], [(1, 1, "2024-01-01"), (3, 2, "2024-01-02")], [(4, 9, "2024-01-01")]):
        arrive(*batch)
    assert counted() == {("2024-01-01", "Drama"): 2, ("2024-01-02", None): 1}
    assert _batches(os.path.join(out, "seen")) == {0}
    arrive((2, 1, "2024-01-01"), (5, 1, "2024-01-01"))
    want = {("2024-01-01", "Drama"): 3, ("2024-01-02", None): 1}
    assert counted() == want  # resumes from the checkpoint
    assert _batches(os.path.join(out, "seen")) == {0, 1}
    assert counted() == want
    assert not os.path.exists(os.path.join(out, "seen", "checkpoint", "state"))

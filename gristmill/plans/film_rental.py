"""Film-rental reports over the catalogue, renters, the rental change feed and payments.

The rental table is a change feed: a rental has an open and a closed version,
some rows are re-delivered and some arrive late.  Reports that describe
rentals use each rental's current version (greatest ``updated_at``);
counting reports count a rental once per ``rental_id``.  Rentals are reduced
to per-film counts before meeting the catalogue, so a film holding a large
share of rentals never concentrates raw rows in one join task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.functions.dates import day_start, deadline_status
from gristmill.functions.numbers import to_decimal
from gristmill.functions.text import concat_text
from gristmill.operators.aggregate import most_frequent, with_share
from gristmill.operators.changes import current_rows_where, drop_copies, latest_by
from gristmill.operators.joins import join_fanout
from gristmill.operators.order import percentile_bucket, top_k_per_group
from gristmill.session import run_folder
from gristmill.sources.files import publish_result, write_csv
from gristmill.sources.tables import read_table

#: Pairs of films that a task counts, about; each from both of its films.
PAIRS_PER_TASK = 250_000


def current_rentals(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Each rental's current version: its row with the greatest ``updated_at``."""
    feed = read_table(spark, data_dir, "rental")
    if columns is not None:
        feed = feed.select("rental_id", "updated_at", *[c for c in columns if c not in ("rental_id", "updated_at")])
    return latest_by(feed, ["rental_id"], "updated_at")


def rentals_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(film_id, rentals)``: distinct rentals per film, using the current version's film."""
    current = current_rentals(spark, data_dir, ["film_id"])
    return current.groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals"))


def names_by_prefix(spark: SparkSession, data_dir: str, prefix: str = "T") -> DataFrame:
    """Renters whose last name, exactly as stored, starts with ``prefix``
    (case-sensitive), sorted by first name for display."""
    renter = read_table(spark, data_dir, "renter")
    hits = renter.filter(F.col("last_name").startswith(prefix))
    return hits.select("customer_id", "first_name", "last_name").orderBy("first_name", "customer_id")


def _returned_between(spark: SparkSession, data_dir: str, lo: str, hi: str) -> DataFrame:
    feed = read_table(spark, data_dir, "rental").select("rental_id", "updated_at", "return_date", "film_id")
    window = F.col("return_date").between(day_start(lo), day_start(hi))
    return current_rows_where(feed, ["rental_id"], "updated_at", window)


def returns_in_period(spark: SparkSession, data_dir: str, lo: str = "2024-05-28", hi: str = "2024-06-01") -> DataFrame:
    """Rentals whose current return time lies between ``lo`` and ``hi`` midnight
    (both included), with the film title, ordered by return time."""
    film = read_table(spark, data_dir, "film").select("film_id", "title")
    rows = _returned_between(spark, data_dir, lo, hi).join(film, "film_id")
    return rows.select("rental_id", "return_date", "title").orderBy("return_date", "rental_id")


def returned_film_details(spark: SparkSession, data_dir: str, lo: str = "2024-05-15", hi: str = "2024-06-01") -> DataFrame:
    """Film id, title, running time and return time of rentals returned in a period."""
    film = read_table(spark, data_dir, "film").select("film_id", "title", "length")
    rows = _returned_between(spark, data_dir, lo, hi).join(film, "film_id")
    return rows.select("rental_id", "film_id", "title", "length", "return_date")


def most_rented_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rentals per film title (namesake films merged), most rented first."""
    film = read_table(spark, data_dir, "film").select("film_id", "title")
    per_film = rentals_per_film(spark, data_dir).join(film, "film_id")
    out = per_film.groupBy("title").agg(F.sum("rentals").cast("long").alias("times_rented"))
    return out.orderBy(F.col("times_rented").desc(), "title")


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total paid per customer over distinct payments, smallest first.

    Copies are removed by a (customer, payment) aggregate, then summed per
    customer; both steps combine map-side, so one heavy customer is split
    across tasks in the first step.
    """
    payment = read_table(spark, data_dir, "payment").select("customer_id", "payment_id", "amount")
    once = payment.groupBy("customer_id", "payment_id").agg(F.any_value("amount").alias("amount"))
    totals = once.groupBy("customer_id").agg(to_decimal(F.sum("amount")).alias("total_spent"))
    return totals.orderBy("total_spent", "customer_id")


def contributor_counts(spark: SparkSession, data_dir: str, year: int = 2006) -> DataFrame:
    """Appearances per actor full name among films released in ``year``
    (namesakes merged), most first."""
    film = read_table(spark, data_dir, "film").filter(F.col("release_year") == year)
    cast = film.select(F.inline("actors"))
    actor = concat_text(F.col("first_name"), F.col("last_name"), sep=" ")
    out = cast.groupBy(actor.alias("actor")).agg(F.count(F.lit(1)).alias("movie_count"))
    return out.orderBy(F.col("movie_count").desc(), "actor")


def _category_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    film = read_table(spark, data_dir, "film").filter(F.col("category").isNotNull())
    return rentals_per_film(spark, data_dir).join(film.select("film_id", "category", "rental_rate"), "film_id")


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per category and their percentage of all categorised rentals."""
    per_cat = _category_rentals(spark, data_dir).groupBy("category").agg(
        F.sum("rentals").cast("long").alias("rental_count")
    )
    return with_share(per_cat, "rental_count", "rental_percent").orderBy(
        F.col("rental_count").desc(), "category"
    )


def category_sales(spark: SparkSession, data_dir: str, publish_as: str | None = "category_sales",
                   export_to: str | bool | None = None) -> DataFrame:
    """Rentals and exact summed list rental rate per category, most rented first.

    The result is published as a temporary view and exported as a headed CSV
    folder (to ``export_to``, or a new folder under the shared checkpoint root
    when it is None; ``False`` skips the export).
    """
    rows = _category_rentals(spark, data_dir)
    out = rows.groupBy("category").agg(
        F.sum("rentals").cast("long").alias("total_rentals"),
        to_decimal(F.sum(F.col("rental_rate") * F.col("rentals"))).alias("total_sales"),
    ).orderBy(F.col("total_rentals").desc(), "category")
    if publish_as or export_to is not False:
        # Computed once, then served to the view, the export and the caller.
        out = out.checkpoint(eager=True)
    if publish_as:
        publish_result(out, publish_as)
    if export_to is not False:
        write_csv(out, export_to or run_folder(spark, "category_sales"))
    return out


def _with_status(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    film = read_table(spark, data_dir, "film").select("film_id", "rental_duration")
    current = current_rentals(spark, data_dir, columns)
    joined = current.join(film, "film_id")
    return joined.withColumn("status", deadline_status(F.col("rental_date"), F.col("return_date"), F.col("rental_duration")))


def rentals_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current rental of a known film with all its columns and its return status."""
    cols = ["rental_id", "rental_date", "film_id", "customer_id", "staff_id", "return_date", "updated_at", "status"]
    return _with_status(spark, data_dir).select(*cols)


def return_status_counts(spark: SparkSession, data_dir: str, publish_as: str | None = "return_status_counts",
                         export_to: str | bool | None = None) -> DataFrame:
    """Rentals per return status (Late, Early, On Time, Not Yet Returned),
    published as a view and exported as a headed CSV folder (see
    :func:`category_sales` for ``export_to``)."""
    # Only the columns the status needs are carried through the fold.
    rows = _with_status(spark, data_dir, ["film_id", "rental_date", "return_date"])
    out = rows.groupBy(F.col("status").alias("return_status")).agg(
        F.count(F.lit(1)).alias("status_count")
    )
    if publish_as or export_to is not False:
        out = out.checkpoint(eager=True)
    if publish_as:
        publish_result(out, publish_as)
    if export_to is not False:
        write_csv(out, export_to or run_folder(spark, "return_status_counts"))
    return out


def sales_by_location(spark: SparkSession, data_dir: str,
                      cities: Sequence[str] = ("Port Vellan", "Kessmouth")) -> DataFrame:
    """Exact summed list rental rate of current rentals by renters living in the given cities."""
    renter = read_table(spark, data_dir, "renter").filter(F.col("city").isin(list(cities))).select("customer_id", "city")
    film = read_table(spark, data_dir, "film").select("film_id", "rental_rate")
    current = current_rentals(spark, data_dir, ["customer_id", "film_id"])
    per_pair = current.join(renter, "customer_id").groupBy("city", "film_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_pair.join(film, "film_id").groupBy("city").agg(
        to_decimal(F.sum(F.col("rental_rate") * F.col("n"))).alias("rental_rate")
    )
    return out


def catalog_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per non-NULL category."""
    film = read_table(spark, data_dir, "film").filter(F.col("category").isNotNull())
    return film.groupBy("category").agg(F.count(F.lit(1)).alias("film_count")).orderBy(
        F.col("film_count").desc(), "category"
    )


def cheap_rented_films(spark: SparkSession, data_dir: str, method: str = "subquery") -> DataFrame:
    """Films rented at least once whose rate is below the catalogue mean rate
    (rounded half-up to cents).

    ``method="subquery"`` uses a semi-join (``IN``) and a scalar subquery;
    ``method="join"`` joins and de-duplicates.  Both give the same rows.
    """
    film = read_table(spark, data_dir, "film").select("film_id", "title", "rental_rate")
    mean_rate = film.select(F.round(F.avg("rental_rate"), 2)).scalar()
    cheap = film.filter(F.col("rental_rate") < mean_rate)
    # Distinct film ids combine map-side, so a heavily rented film is one key, not its rows.
    rented = read_table(spark, data_dir, "rental").select("film_id").distinct()
    if method == "subquery":
        return cheap.join(rented, "film_id", "left_semi")
    if method == "join":
        return cheap.join(rented, "film_id").select("film_id", "title", "rental_rate").distinct()
    raise ValueError(f"unknown method {method!r}")


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile bucket (1-100) of each film's allowed rental days over the catalogue."""
    film = read_table(spark, data_dir, "film").select("film_id", "title", "rental_duration")
    order = [F.col("rental_duration").asc_nulls_last(), F.col("film_id").asc()]
    return percentile_bucket(film, order, 100)


def length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile bucket (1-100) of each film's running time; unknown lengths last."""
    film = read_table(spark, data_dir, "film").select("film_id", "title", "length")
    order = [F.col("length").asc_nulls_last(), F.col("film_id").asc()]
    return percentile_bucket(film, order, 100)


def most_frequent_film_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most common running time and its film count (smallest on ties);
    empty when no length repeats."""
    film = read_table(spark, data_dir, "film").select("length")
    return most_frequent(film, "length", "film_count")


def renter_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names: trimmed first and last name joined by one space and
    upper-cased, with the number of renters sharing the name."""
    renter = read_table(spark, data_dir, "renter").select("customer_id", "first_name", "last_name")
    full = F.upper(concat_text(F.trim("first_name"), F.trim("last_name"), sep=" "))
    named = renter.select("customer_id", full.alias("full_name"))
    counts = named.groupBy("full_name").agg(F.count(F.lit(1)).alias("namesakes"))
    return named.join(counts, "full_name").select("customer_id", "full_name", "namesakes")


def staff_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff names with email, address, city and country."""
    return read_table(spark, data_dir, "staff").select("staff_id", "first_name", "last_name", "email", "address", "city", "country")


def overdue_reminders(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Renters holding films past their due date on ``as_of``, with contact
    details, the titles by due date, and what replacing the films costs."""
    film = read_table(spark, data_dir, "film").select("film_id", "title", "rental_duration", "replacement_cost")
    open_rentals = current_rentals(spark, data_dir, ["film_id", "customer_id", "rental_date", "return_date"]).filter("return_date IS NULL")
    due = F.date_add(F.to_date("rental_date"), F.col("rental_duration"))
    late = open_rentals.join(film, "film_id").withColumn("due", due).filter(F.col("due") < F.lit(as_of).cast("date"))
    held = late.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("overdue_films"), F.min("due").alias("oldest_due"),
        F.array_sort(F.collect_list(F.struct("due", "rental_id", "title"))).alias("_films"),
        F.sum("replacement_cost").cast("decimal(18,2)").alias("replacement_total"))
    renter = read_table(spark, data_dir, "renter").select("customer_id", "first_name", "last_name", "email")
    return held.join(renter, "customer_id").select(
        "customer_id", "first_name", "last_name", "email", "overdue_films", "oldest_due",
        F.col("_films.title").alias("titles"), "replacement_total")


def payment_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load payments with the declared schema, drop re-delivered copies and split
    them into accepted payments (tied to a known rental) and a quarantine with
    a reason.

    One pass classifies every distinct payment and writes a dataset split by
    ``disposition``; the accepted folder is the payments table and the
    quarantined folder carries ``reason``.  Returns the accepted table.
    """
    out_dir = out_dir or run_folder(spark, "payment_ingest")
    payment = drop_copies(read_table(spark, data_dir, "payment"), ["payment_id"])
    known = read_table(spark, data_dir, "rental").select("rental_id").distinct().withColumn("_known", F.lit(True))
    # Payments without a rental id skip the join: NULL keys would all land in one task.
    keyed = payment.filter(F.col("rental_id").isNotNull()).join(known, "rental_id", "left")
    unkeyed = payment.filter(F.col("rental_id").isNull()).withColumn("_known", F.lit(None).cast("boolean"))
    tagged = keyed.unionByName(unkeyed)
    reason = (
        F.when(F.col("rental_id").isNull(), F.lit("missing rental_id"))
        .when(F.col("_known").isNull(), F.lit("unknown rental_id"))
    )
    cols = ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date"]
    classified = tagged.select(
        *cols, reason.alias("reason"),
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("quarantined")).alias("disposition"),
    )
    classified.write.mode("errorifexists").partitionBy("disposition").parquet(out_dir)
    written = spark.read.schema(classified.schema).parquet(out_dir)
    return written.filter("disposition = 'accepted'").select(*cols)


def payment_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined payments written by :func:`payment_ingest`, with reasons."""
    return spark.read.parquet(f"{out_dir}/disposition=quarantined")


def actor_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films, rentals and payments per actor; each counts in full for every actor of a film.

    Namesakes with different ids stay apart; of several spellings of one
    actor's name the first in code-point order is shown.  Actors whose films
    were never rented or paid for have 0.
    """
    film = read_table(spark, data_dir, "film").select("film_id", F.explode("actors").alias("_a"))
    cast = film.filter(F.col("_a.actor_id").isNotNull()).select("film_id", "_a.actor_id", concat_text(F.col("_a.first_name"), F.col("_a.last_name")).alias("actor"))
    actors = cast.groupBy("actor_id").agg(F.min("actor").alias("actor"), F.count_distinct("film_id").alias("films"))
    payments = drop_copies(read_table(spark, data_dir, "payment").select("payment_id", "rental_id", "amount"), ["payment_id"])
    paid = payments.filter(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(F.sum("amount").alias("revenue"))
    rentals = current_rentals(spark, data_dir, ["film_id"]).join(paid, "rental_id", "left")
    rentals = rentals.select("film_id", F.lit(1).alias("rentals"), F.coalesce("revenue", F.lit(0)).alias("revenue"))
    totals = join_fanout(rentals, cast.select("film_id", "actor_id").distinct(), "film_id", ["rentals", "revenue"], by="actor_id")
    return actors.join(totals, "actor_id", "left").select(
        "actor_id", "actor", "films", F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
        to_decimal(F.coalesce("revenue", F.lit(0))).alias("revenue"))


def rental_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals never paid, or paid below the film's list rate, with the missing amount.

    A payment counts for the rental it names, whoever paid.
    """
    payments = drop_copies(read_table(spark, data_dir, "payment").select("payment_id", "rental_id", "amount"), ["payment_id"])
    paid = payments.filter(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"))
    rates = read_table(spark, data_dir, "film").select("film_id", "rental_rate")
    rentals = current_rentals(spark, data_dir, ["film_id", "customer_id", "rental_date"]).join(rates, "film_id").join(paid, "rental_id", "left")
    amount = F.coalesce("paid", F.lit(0))
    return rentals.select(
        "rental_id", "customer_id", "rental_date", F.coalesce("payments", F.lit(0).cast("long")).alias("payments"), to_decimal(amount).alias("paid"),
        to_decimal(F.col("rental_rate") - amount).alias("shortfall")).filter(F.col("shortfall") > 0)


def films_rented_together(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each film the ``k`` films that its renters most often rented, too.

    Two films are as similar as the share of renters of either who rented both.
    Pairs far outnumber rentals, so they are only made where they are counted:
    a film's task gets the whole list of films of each of its renters.  There are
    as many tasks as the pairs need, and a film with more renters than a task's
    share has several, each for some of the other films.
    """
    film = read_table(spark, data_dir, "film").select("film_id", "title")
    rented = current_rentals(spark, data_dir, ["film_id", "customer_id"]).join(film, "film_id", "left_semi")
    folder = run_folder(spark, "films_by_customer")
    rented.select("customer_id", "film_id").distinct().write.parquet(folder)
    rented = spark.read.schema("customer_id long, film_id long").parquet(folder)
    n_pairs, n_rented = rented.groupBy("customer_id").count().agg(F.sum(F.expr("count * (count - 1) div 2")), F.sum("count")).first()
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, -(-(n_pairs or 0) // PAIRS_PER_TASK))

    # Each film carries its number of renters, so pairs needn't be joined with it.
    renters = rented.groupBy("film_id").agg(F.count(F.lit(1)).alias("renters"))
    shelves = (rented.join(renters, "film_id").repartition(max(least, tasks // 8), "customer_id")
               .groupBy("customer_id").agg(F.collect_list(F.struct("film_id", "renters")).alias("films")))
    sides = shelves.select("films", F.inline("films").alias("a", "a_renters"))

    # Block b of film a has the other films whose hash leaves b; nearly all films have block 0 alone.
    blocks = F.ceil(F.col("a_renters") * tasks / (n_rented or 1))
    block = lambda film: F.pmod(F.xxhash64(film.film_id), blocks)
    held = F.when(blocks > 1, F.array_distinct(F.transform("films", block))).otherwise(F.array(F.lit(0).cast("long")))
    sides = sides.select("*", F.explode(held).alias("b"))
    sides = sides.withColumn("films", F.when(blocks > 1, F.filter("films", lambda film: block(film) == F.col("b"))).otherwise(F.col("films")))
    # Two arrays of numbers take less room in the shuffle than one of structs.
    sides = sides.select("a", "b", "a_renters", F.col("films.film_id").alias("others"), F.col("films.renters").alias("renters")).repartition(tasks, "a", "b")
    pairs = sides.select("a", "b", "a_renters", F.inline(F.arrays_zip("others", "renters")).alias("other_id", "renters")).filter("other_id <> a")
    alike = pairs.groupBy("a", "b", "other_id").agg(F.count(F.lit(1)).alias("common"), F.max(F.col("a_renters") + F.col("renters")).alias("renters"))
    alike = alike.select(F.col("a").alias("film_id"), "other_id", "common", (F.col("common") / (F.col("renters") - F.col("common"))).alias("similarity"))
    best = top_k_per_group(alike, ["film_id"], [F.col("similarity").desc(), F.col("other_id").asc()], k)
    titles = film.select(F.col("film_id").alias("other_id"), F.col("title").alias("other_title"))
    return best.join(titles, "other_id").select("film_id", "rank", "other_id", "other_title", "common", "similarity")


STAFF_ROSTER_SQL = "SELECT staff_id, first_name, last_name, email, address, city, country FROM staff"

# Reference SQL (DuckDB dialect) over views named after the tables; each
# states what the job of the same name returns.

CURRENT_RENTAL_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY updated_at DESC) AS rn FROM rental
) WHERE rn = 1
"""

NAMES_BY_PREFIX_SQL = """
SELECT customer_id, first_name, last_name FROM renter WHERE starts_with(last_name, 'T')
"""

RETURNS_IN_PERIOD_SQL = f"""
SELECT r.rental_id, r.return_date, f.title
FROM ({CURRENT_RENTAL_SQL}) r JOIN film f ON f.film_id = r.film_id
WHERE r.return_date BETWEEN TIMESTAMP '2024-05-28 00:00:00' AND TIMESTAMP '2024-06-01 00:00:00'
"""

RETURNED_FILM_DETAILS_SQL = f"""
SELECT r.rental_id, r.film_id, f.title, f.length, r.return_date
FROM ({CURRENT_RENTAL_SQL}) r JOIN film f ON f.film_id = r.film_id
WHERE r.return_date BETWEEN TIMESTAMP '2024-05-15 00:00:00' AND TIMESTAMP '2024-06-01 00:00:00'
"""

MOST_RENTED_TITLES_SQL = f"""
SELECT f.title, count(*)::BIGINT AS times_rented
FROM ({CURRENT_RENTAL_SQL}) r JOIN film f ON f.film_id = r.film_id
GROUP BY f.title
"""

CUSTOMER_SPEND_SQL = """
SELECT customer_id, sum(amount)::DECIMAL(18,2) AS total_spent
FROM (SELECT DISTINCT payment_id, customer_id, amount FROM payment)
GROUP BY customer_id
"""

CONTRIBUTOR_COUNTS_SQL = """
SELECT coalesce(a.first_name, '') || ' ' || coalesce(a.last_name, '') AS actor, count(*)::BIGINT AS movie_count
FROM (SELECT unnest(actors) AS a FROM film WHERE release_year = 2006)
GROUP BY 1
"""

CATEGORY_SHARE_SQL = f"""
WITH c AS (
  SELECT f.category, count(*)::BIGINT AS rental_count
  FROM ({CURRENT_RENTAL_SQL}) r JOIN film f ON f.film_id = r.film_id
  WHERE f.category IS NOT NULL GROUP BY f.category
)
SELECT category, rental_count,
  (floor((rental_count * 20000 + (SELECT sum(rental_count) FROM c)) / (2 * (SELECT sum(rental_count) FROM c)))::BIGINT)::DOUBLE / 100.0 AS rental_percent
FROM c
"""

CATEGORY_SALES_SQL = f"""
SELECT f.category, count(*)::BIGINT AS total_rentals, sum(f.rental_rate)::DECIMAL(18,2) AS total_sales
FROM ({CURRENT_RENTAL_SQL}) r JOIN film f ON f.film_id = r.film_id
WHERE f.category IS NOT NULL GROUP BY f.category
"""

STATUS_SQL = f"""
SELECT r.*, CASE
    WHEN r.return_date IS NULL THEN 'Not Yet Returned'
    WHEN CAST(r.return_date AS DATE) > CAST(r.rental_date AS DATE) + f.rental_duration THEN 'Late'
    WHEN CAST(r.return_date AS DATE) < CAST(r.rental_date AS DATE) + f.rental_duration THEN 'Early'
    ELSE 'On Time' END AS status
FROM ({CURRENT_RENTAL_SQL}) r JOIN film f ON f.film_id = r.film_id
"""

RENTALS_WITH_STATUS_SQL = STATUS_SQL

RETURN_STATUS_COUNTS_SQL = f"""
SELECT status AS return_status, count(*)::BIGINT AS status_count FROM ({STATUS_SQL}) GROUP BY status
"""

SALES_BY_LOCATION_SQL = f"""
SELECT c.city, sum(f.rental_rate)::DECIMAL(18,2) AS rental_rate
FROM ({CURRENT_RENTAL_SQL}) r
JOIN renter c ON c.customer_id = r.customer_id
JOIN film f ON f.film_id = r.film_id
WHERE c.city IN ('Port Vellan', 'Kessmouth')
GROUP BY c.city
"""

CATALOG_BY_CATEGORY_SQL = """
SELECT category, count(*)::BIGINT AS film_count FROM film WHERE category IS NOT NULL GROUP BY category
"""

CHEAP_RENTED_FILMS_SQL = """
SELECT film_id, title, rental_rate FROM film
WHERE rental_rate < (SELECT round(sum(rental_rate) / count(rental_rate), 2) FROM film)
  AND film_id IN (SELECT film_id FROM rental)
"""

DURATION_PERCENTILES_SQL = """
SELECT film_id, title, rental_duration,
  ntile(100) OVER (ORDER BY rental_duration ASC NULLS LAST, film_id)::INTEGER AS percentile
FROM film
"""

LENGTH_PERCENTILES_SQL = """
SELECT film_id, title, length,
  ntile(100) OVER (ORDER BY length ASC NULLS LAST, film_id)::INTEGER AS percentile
FROM film
"""

MOST_FREQUENT_FILM_LENGTH_SQL = """
SELECT length, count(*)::BIGINT AS film_count FROM film WHERE length IS NOT NULL
GROUP BY length HAVING count(*) > 1 ORDER BY count(*) DESC, length LIMIT 1
"""

RENTER_DIRECTORY_SQL = """
WITH n AS (
  SELECT customer_id,
    replace(upper(coalesce(trim(first_name), '') || ' ' || coalesce(trim(last_name), '')), 'ẞ', 'SS') AS full_name
  FROM renter
)
SELECT customer_id, full_name, count(*) OVER (PARTITION BY full_name)::BIGINT AS namesakes FROM n
"""

PAYMENT_INGEST_SQL = """
SELECT DISTINCT p.payment_id, p.customer_id, p.staff_id, p.rental_id, p.amount, p.payment_date
FROM payment p WHERE p.rental_id IN (SELECT rental_id FROM rental)
"""

RENTAL_CURRENT_STATE_SQL = CURRENT_RENTAL_SQL


def rental_category_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rentals per film category and calendar month of the rental
    (current versions; NULL category is its own group).

    Rentals are first counted per (film, month), so the catalogue join sees
    one row per film and month rather than one per rental.
    """
    film = read_table(spark, data_dir, "film").select("film_id", "category")
    current = current_rentals(spark, data_dir, ["film_id", "rental_date"])
    per_film = current.groupBy("film_id", F.trunc("rental_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    out = per_film.join(film, "film_id").groupBy("category", "month").agg(F.sum("n").cast("long").alias("rentals"))
    return out.orderBy("month", "category")


RENTAL_CATEGORY_MONTHS_SQL = f"""
SELECT f.category, CAST(date_trunc('month', r.rental_date) AS DATE) AS month, count(*)::BIGINT AS rentals
FROM ({CURRENT_RENTAL_SQL}) r JOIN film f ON f.film_id = r.film_id
GROUP BY 1, 2
"""

OVERDUE_REMINDERS_SQL = f"""
SELECT customer_id, n.first_name, n.last_name, n.email, count(*) AS overdue_films, min(due) AS oldest_due,
  list(title ORDER BY due, rental_id) AS titles, sum(replacement_cost)::DECIMAL(18,2) AS replacement_total
FROM (SELECT r.customer_id, r.rental_id, f.title, f.replacement_cost, CAST(r.rental_date AS DATE) + f.rental_duration AS due
      FROM ({CURRENT_RENTAL_SQL}) r JOIN film f USING (film_id) WHERE r.return_date IS NULL) l
JOIN renter n USING (customer_id) WHERE due < DATE '2025-12-31' GROUP BY ALL
"""

ACTOR_EARNINGS_SQL = """
WITH a AS (SELECT DISTINCT film_id, unnest(actors) AS a FROM film),
c AS (SELECT film_id, a.actor_id AS actor_id, coalesce(a.first_name, '') || ' ' || coalesce(a.last_name, '') AS actor FROM a WHERE a.actor_id IS NOT NULL),
r AS (SELECT rental_id, arg_max(film_id, updated_at) AS film_id FROM rental GROUP BY rental_id),
p AS (SELECT rental_id, sum(amount) AS amount FROM (SELECT DISTINCT ON (payment_id) * FROM payment) GROUP BY rental_id),
t AS (SELECT actor_id, count(*) AS rentals, sum(amount) AS revenue
      FROM (SELECT DISTINCT film_id, actor_id FROM c) JOIN r USING (film_id) LEFT JOIN p USING (rental_id) GROUP BY actor_id)
SELECT actor_id, min(actor) AS actor, count(DISTINCT film_id)::BIGINT AS films, coalesce(any_value(rentals), 0)::BIGINT AS rentals,
  coalesce(any_value(revenue), 0)::DECIMAL(18, 2) AS revenue
FROM c LEFT JOIN t USING (actor_id) GROUP BY actor_id
"""

RENTAL_SHORTFALLS_SQL = """
WITH r AS (SELECT rental_id, unnest(arg_max({'film_id': film_id, 'customer_id': customer_id, 'rental_date': rental_date}, updated_at)) FROM rental GROUP BY rental_id),
p AS (SELECT rental_id, count(*) AS payments, sum(amount) AS paid FROM (SELECT DISTINCT ON (payment_id) * FROM payment) GROUP BY rental_id)
SELECT rental_id, customer_id, rental_date, coalesce(payments, 0)::BIGINT AS payments, coalesce(paid, 0)::DECIMAL(18, 2) AS paid,
  (rental_rate - coalesce(paid, 0))::DECIMAL(18, 2) AS shortfall
FROM r JOIN film USING (film_id) LEFT JOIN p USING (rental_id) WHERE rental_rate > coalesce(paid, 0)
"""

FILMS_RENTED_TOGETHER_SQL = """
WITH r AS (SELECT rental_id, unnest(arg_max({'film_id': film_id, 'customer_id': customer_id}, updated_at)) FROM rental GROUP BY rental_id),
c AS (SELECT DISTINCT customer_id, film_id FROM r WHERE film_id IN (SELECT film_id FROM film)),
n AS (SELECT film_id, count(*) AS n FROM c GROUP BY film_id),
p AS (SELECT x.film_id, y.film_id AS other_id, count(*) AS common FROM c x JOIN c y ON x.customer_id = y.customer_id AND x.film_id <> y.film_id GROUP BY ALL),
s AS (SELECT p.*, common / (x.n + y.n - common) AS similarity FROM p JOIN n x ON x.film_id = p.film_id JOIN n y ON y.film_id = p.other_id),
k AS (SELECT *, (row_number() OVER (PARTITION BY film_id ORDER BY similarity DESC, other_id))::INTEGER AS rank FROM s)
SELECT k.film_id, rank, other_id, title AS other_title, common::BIGINT AS common, similarity FROM k JOIN film f ON f.film_id = other_id WHERE rank <= 5
"""

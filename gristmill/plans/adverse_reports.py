"""Adverse-event report analyses over nested documents.

Each report holds a consumer struct and arrays of outcomes, reactions and
products.  Reports can be re-delivered as exact copies, so every count is
of distinct ``report_number`` values.  Term counts explode only the array
they need and de-duplicate (report, term) pairs before counting: the
de-duplication is spread by both columns, so one very common term does not
gather its raw rows in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.functions.dates import parse_date
from gristmill.functions.numbers import parse_number
from gristmill.functions.text import contains_phrase, title_case
from gristmill.operators.aggregate import describe, frequency_stats, rank_quantiles
from gristmill.operators.changes import drop_copies
from gristmill.operators.distribution import density_curve, grouped_histogram
from gristmill.operators.features import fit_row
from gristmill.operators.order import edge_rows, top_k
from gristmill.session import run_folder
from gristmill.sources.documents import broken_replies, child_table, read_json_counts, read_json_records
from gristmill.sources.schemas import TABLES
from gristmill.sources.tables import read_table

YEARS_UNIT = "year(s)"
NOT_REPORTED = "Not Reported"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "adverse_report")


def reports(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Reports with copies removed (copies share ``report_number`` and are identical).

    Only the requested columns are carried through the de-duplication shuffle.
    """
    df = _raw(spark, data_dir)
    if columns is not None:
        df = df.select("report_number", *[c for c in columns if c != "report_number"])
    return drop_copies(df, ["report_number"])


def age_in_years(consumer: Column) -> Column:
    """Consumer age as a number when the unit is exactly years, else NULL."""
    return F.when(consumer.getField("age_unit") == F.lit(YEARS_UNIT), parse_number(consumer.getField("age")))


def gender_or_not_reported(consumer: Column) -> Column:
    """Consumer gender, or "Not Reported" when the struct or gender is NULL or blank."""
    g = consumer.getField("gender")
    return F.when(g.isNull() | g.rlike(r"(?U)^\s*$"), F.lit(NOT_REPORTED)).otherwise(g)


def term_counts(df: DataFrame, array_col: str, group: Sequence[Column] = (), name: str = "term") -> DataFrame:
    """Distinct reports per array element (NULL elements ignored), optionally
    within extra grouping columns."""
    pairs = df.select("report_number", *group, F.explode(array_col).alias(name)).filter(F.col(name).isNotNull())
    keys = [c for c in pairs.columns if c != "report_number"]
    return pairs.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("reports"))


def report_normalize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split reports into a typed report table and reaction, outcome and product
    child tables, written as Parquet folders sharing ``report_number``.

    De-duplicated documents are written once and the four tables are derived
    from that written copy, so the de-duplication is not repeated per table.
    Returns the report table.
    """
    out_dir = out_dir or run_folder(spark, "report_normalize")
    _write_report_tables(reports(spark, data_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/report")


def _write_report_tables(documents: DataFrame, out_dir: str) -> None:
    """Write distinct reports as a report table and one table for each of their arrays."""
    documents.write.mode("errorifexists").parquet(f"{out_dir}/documents")
    docs = documents.sparkSession.read.schema(documents.schema).parquet(f"{out_dir}/documents")
    c = F.col("consumer")
    report = docs.select(
        "report_number",
        parse_date(F.col("date_created")).alias("date_created"),
        parse_date(F.col("date_started")).alias("date_started"),
        F.year(parse_date(F.col("date_created"))).alias("year_created"),
        parse_number(c.getField("age")).alias("consumer_age"),
        c.getField("age_unit").alias("consumer_age_unit"),
        c.getField("gender").alias("consumer_gender"),
        F.coalesce(F.size("reactions"), F.lit(0)).cast("int").alias("n_reactions"),
        F.coalesce(F.size("outcomes"), F.lit(0)).cast("int").alias("n_outcomes"),
        F.coalesce(F.size("products"), F.lit(0)).cast("int").alias("n_products"),
    )
    report.write.mode("errorifexists").parquet(f"{out_dir}/report")
    child_table(docs, "report_number", "reactions", "reaction").write.mode("errorifexists").parquet(f"{out_dir}/reaction")
    child_table(docs, "report_number", "outcomes", "outcome").write.mode("errorifexists").parquet(f"{out_dir}/outcome")
    child_table(docs, "report_number", "products").write.mode("errorifexists").parquet(f"{out_dir}/product")


def ingest_report_replies(replies: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Turn stored search replies into report tables; returns the product table.

    ``replies`` has ``date_created`` and ``body``, a JSON text whose array
    ``results`` holds that day's reports.  Writes the tables that
    :func:`report_normalize` describes and, as ``broken``, the replies that
    aren't valid JSON, of which nothing else is kept.  Reports that came more
    than once count once.  Products have their role and brand written for
    display; a missing product gives no row but keeps its place.
    """
    spark = replies.sparkSession
    out_dir = out_dir or run_folder(spark, "report_replies")
    # Two writes read the replies, which are computed once for both; on disk, as texts can be large.
    cached_before = replies.storageLevel != StorageLevel.NONE
    if not cached_before:
        replies.persist(StorageLevel.DISK_ONLY)
    try:
        broken_replies(replies, "body").write.parquet(f"{out_dir}/broken")
        found = read_json_records(replies, "body", TABLES["adverse_report"]).filter(F.col("report_number").isNotNull())
        _write_report_tables(drop_copies(found, ["report_number"]), out_dir)
    finally:
        if not cached_before:
            replies.unpersist()
    docs = spark.read.parquet(f"{out_dir}/documents")
    products = docs.select("report_number", F.posexplode("products").alias("position", "_p")).filter(F.col("_p").isNotNull())
    return products.select("report_number", "position", *[title_case(F.col(f"_p.{c}")).alias(c) for c in ("role", "name_brand")],
                           "_p.industry_code", "_p.industry_name")


def reaction_trends(replies: DataFrame) -> DataFrame:
    """Each reaction's share of a year's reports, for every year since it was first reported.

    ``replies`` has ``year`` and ``body``, a JSON text with the year's ``total``
    and ``results``, the number of reports of each term.  Terms count together
    where they differ in case alone.  A year without a reply has no reports, and
    neither a share nor a change to or from it.
    """
    totals = replies.select("year", F.coalesce(F.get_json_object("body", "$.total").cast("long"), F.lit(0)).alias("year_reports"))
    counts = read_json_counts(replies, "body", title=True, keep=["year"])
    last = totals.filter(F.col("year_reports") > 0).select(F.max("year")).scalar()
    # A reaction has one count a year, so its years fit one row.
    known = counts.groupBy(F.col("term").alias("reaction")).agg(
        F.map_from_entries(F.collect_list(F.struct("year", "count"))).alias("_counts"), F.min("year").alias("_first"))
    years = known.select("reaction", "_counts", F.explode(F.sequence("_first", F.greatest(last, "_first"))).alias("year"))
    rows = years.select("reaction", "year", F.coalesce(F.element_at("_counts", F.col("year")), F.lit(0).cast("long")).alias("reports"))
    rows = rows.join(totals, "year", "left").withColumn("year_reports", F.coalesce("year_reports", F.lit(0).cast("long")))
    rows = rows.withColumn("share", F.when(F.col("year_reports") > 0, F.col("reports") / F.col("year_reports")))
    before = F.lag("share").over(Window.partitionBy("reaction").orderBy("year"))
    return rows.select("reaction", "year", "reports", "year_reports", "share", (F.col("share") - before).alias("share_change"))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    days = _raw(spark, data_dir).select("report_number", parse_date(F.col("date_created")).alias("day"))
    return days.filter(F.col("day").isNotNull()).distinct().groupBy("day").agg(F.count(F.lit(1)).alias("reports"))


def daily_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reports created on each calendar day that has any."""
    return _daily(spark, data_dir).orderBy("day")


def peak_report_days(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` busiest days (ties by earlier day), listed by date, with their rank."""
    top = top_k(_daily(spark, data_dir), [F.col("reports").desc(), F.col("day").asc()], k, "peak_rank")
    return top.select("day", "reports", "peak_rank").orderBy("day")


def reaction_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reports per exact reaction term, most frequent first, no cap."""
    return term_counts(_raw(spark, data_dir), "reactions").orderBy(F.col("reports").desc(), "term")


def outcome_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reports per outcome, most frequent first."""
    return term_counts(_raw(spark, data_dir), "outcomes").orderBy(F.col("reports").desc(), "term")


def consumer_gender_counts(spark: SparkSession, data_dir: str, keep: Sequence[str] = ("Female", "Male")) -> DataFrame:
    """Reports per consumer gender; genders outside ``keep`` fold into "Other"."""
    g = gender_or_not_reported(F.col("consumer"))
    grouped = F.when(g.isin(list(keep)), g).otherwise(F.lit("Other"))
    pairs = _raw(spark, data_dir).select("report_number", grouped.alias("gender")).distinct()
    return pairs.groupBy("gender").agg(F.count(F.lit(1)).alias("reports"))


def _ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(report_number, age) for reports whose age is given in years."""
    a = _raw(spark, data_dir).select("report_number", age_in_years(F.col("consumer")).alias("age"))
    return a.filter(F.col("age").isNotNull()).distinct()


def consumer_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and mode of consumer age in years, from the age frequency table."""
    freq = _ages(spark, data_dir).groupBy("age").agg(F.count(F.lit(1)).alias("n"))
    s = frequency_stats(freq, "age", "n")
    return s.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("reports"),
        F.col("mean").alias("mean_age"), F.col("median").alias("median_age"), F.col("mode").alias("mode_age"),
    )


def industry_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports, reaction mentions and outcome mentions per product industry code,
    ranked by outcome mentions."""
    docs = reports(spark, data_dir, ["reactions", "outcomes", "products"])
    per_report = docs.select(
        "report_number",
        F.array_distinct(F.filter(F.transform("products", lambda p: p.getField("industry_code")), lambda x: x.isNotNull())).alias("codes"),
        F.size(F.array_distinct(F.filter("reactions", lambda x: x.isNotNull()))).alias("_nr"),
        F.size(F.array_distinct(F.filter("outcomes", lambda x: x.isNotNull()))).alias("_no"),
    )
    totals = per_report.select(F.explode("codes").alias("industry_code"), "_nr", "_no").groupBy("industry_code").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum("_nr").cast("long").alias("reaction_total"),
        F.sum("_no").cast("long").alias("outcome_total"),
    )
    # Names come from the same de-duplicated documents (copies add nothing to a minimum).
    names = docs.select(F.inline("products")).filter(F.col("industry_code").isNotNull()).groupBy(
        "industry_code").agg(F.min("industry_name").alias("industry_name"))
    out = totals.join(names, "industry_code", "left")
    # One row per industry: the ranking window runs over a small summary.
    w = Window.orderBy(F.col("outcome_total").desc(), F.col("industry_code").asc())
    return out.select("industry_code", "industry_name", "reports", "reaction_total", "outcome_total",
                      F.row_number().over(w).cast("int").alias("outcome_rank"))


def terms_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reaction and outcome report counts for all reports and for each gender."""
    raw = _raw(spark, data_dir)
    seg = F.array(F.lit("All"), gender_or_not_reported(F.col("consumer")))
    kinds = F.array(
        F.struct(F.lit("reaction").alias("kind"), F.col("reactions").alias("terms")),
        F.struct(F.lit("outcome").alias("kind"), F.col("outcomes").alias("terms")),
    )
    rows = raw.select("report_number", F.explode(seg).alias("segment"), F.explode(kinds).alias("_k"))
    rows = rows.select("report_number", "segment", F.col("_k.kind").alias("kind"), F.explode("_k.terms").alias("term"))
    rows = rows.filter(F.col("term").isNotNull()).distinct()
    return rows.groupBy("segment", "kind", "term").agg(F.count(F.lit(1)).alias("reports"))


def top_reaction_share(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most reported reactions, each as a percentage of those ``k`` together."""
    counts = term_counts(_raw(spark, data_dir), "reactions")
    top = top_k(counts, [F.col("reports").desc(), F.col("term").asc()], k)
    total = F.sum("reports").over(Window.partitionBy())
    return top.select("rank", "term", "reports", (F.lit(100.0) * F.col("reports") / total).alias("share_percent"))


def reactions_above_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reaction's report count relative to the median term count, with a
    flag for counts in the top quartile."""
    counts = term_counts(_raw(spark, data_dir), "reactions")
    s = fit_row(counts, {"base": F.percentile("reports", F.lit(0.5)), "q3": F.percentile("reports", F.lit(0.75))})
    return counts.select(
        "term", "reports",
        (F.lit(100.0) * (F.col("reports") / s["base"] - F.lit(1.0))).alias("pct_above_median"),
        (F.col("reports") >= s["q3"]).alias("top_quartile"),
    )


def _matching(phrase: str) -> Column:
    """True for reports with a reaction containing ``phrase`` as whole words."""
    return F.exists("reactions", lambda x: contains_phrase(x, phrase))


def phrase_search(spark: SparkSession, data_dir: str, phrase: str = "abdominal pain") -> DataFrame:
    """Reports with a reaction containing ``phrase`` as whole words, ignoring case."""
    raw = _raw(spark, data_dir).select("report_number", "date_created", "reactions")
    return drop_copies(raw.filter(_matching(phrase)), ["report_number"])


def industry_search(spark: SparkSession, data_dir: str, code: str = "54") -> DataFrame:
    """Reports with at least one product of industry ``code``, with the number of such products."""
    raw = _raw(spark, data_dir).select("report_number", "date_created", "products")
    hits = raw.select(
        "report_number", "date_created",
        F.size(F.filter("products", lambda p: p.getField("industry_code") == F.lit(code))).cast("int").alias("n_matching"),
    ).filter(F.col("n_matching") > 0)
    return drop_copies(hits, ["report_number"])


def year_outcome_counts(spark: SparkSession, data_dir: str, phrase: str = "abdominal pain") -> DataFrame:
    """For reports matching a reaction phrase: distinct reports per (year created,
    outcome); a report without outcomes counts under outcome NULL."""
    raw = _raw(spark, data_dir)
    hits = raw.filter(_matching(phrase)).select(
        "report_number", F.year(parse_date(F.col("date_created"))).alias("year"),
        F.explode_outer(F.array_distinct("outcomes")).alias("outcome"),
    ).distinct()
    return hits.groupBy("year", "outcome").agg(F.count(F.lit(1)).alias("reports"))


def period_top_pairs(spark: SparkSession, data_dir: str, lo: str = "2004-01-01", hi: str = "2021-01-01", k: int = 10) -> DataFrame:
    """The ``k`` most frequent (industry, reaction) pairs among reports started in a period.

    A joined row is a reaction times an outcome (or one NULL outcome) times a
    product.  Outcomes only multiply the count, so each report contributes
    ``max(outcomes, 1)`` per (product, reaction) instead of exploding outcomes.
    """
    started = parse_date(F.col("date_started"))
    docs = _raw(spark, data_dir).filter(started.between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    docs = drop_copies(docs.select("report_number", "reactions", "products", "outcomes"), ["report_number"])
    rows = docs.select(
        "report_number", F.greatest(F.size("outcomes"), F.lit(1)).alias("_w"),
        F.explode("reactions").alias("reaction"), "products",
    )
    rows = rows.select("report_number", "_w", "reaction", F.explode("products").alias("_p")).select(
        "report_number", "_w", "reaction", F.col("_p.industry_name").alias("industry_name"))
    per_report = rows.groupBy("report_number", "industry_name", "reaction").agg(F.sum("_w").alias("_j"))
    pairs = per_report.groupBy("industry_name", "reaction").agg(
        F.sum("_j").cast("long").alias("joined_rows"), F.count(F.lit(1)).alias("reports"))
    order = [F.col("joined_rows").desc(), F.col("industry_name").asc_nulls_last(), F.col("reaction").asc_nulls_last()]
    return top_k(pairs, order, k).select("rank", "industry_name", "reaction", "joined_rows", "reports")


def _industry_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    rows = raw.select(
        "report_number", age_in_years(F.col("consumer")).alias("age"),
        F.explode(F.array_distinct(F.filter(F.transform("products", lambda p: p.getField("industry_name")), lambda x: x.isNotNull()))).alias("industry_name"),
    )
    return rows.filter(F.col("age").isNotNull()).distinct()


def age_histogram_by_industry(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Consumer-age histogram per product industry on shared equal-width bins."""
    h = grouped_histogram(_industry_ages(spark, data_dir), "age", ["industry_name"], bins, shared=True, count_name="reports")
    return h


def age_density_by_gender(spark: SparkSession, data_dir: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density of consumer age per gender on a shared grid."""
    raw = _raw(spark, data_dir)
    ages = raw.select("report_number", F.col("consumer.gender").alias("gender"), age_in_years(F.col("consumer")).alias("age"))
    ages = ages.filter(F.col("age").isNotNull()).distinct()
    return density_curve(ages, "age", "gender", points)


def outcome_drilldown(spark: SparkSession, data_dir: str, outcome: str = "Death") -> DataFrame:
    """For reports listing ``outcome``: distinct reports per product industry and per reaction."""
    raw = _raw(spark, data_dir)
    hits = raw.filter(F.array_contains("outcomes", outcome))
    industries = hits.select("report_number", F.lit("industry").alias("kind"),
                             F.explode(F.transform("products", lambda p: p.getField("industry_name"))).alias("term"))
    reactions = hits.select("report_number", F.lit("reaction").alias("kind"), F.explode("reactions").alias("term"))
    rows = industries.unionByName(reactions).distinct()
    return rows.groupBy("kind", "term").agg(F.count(F.lit(1)).alias("reports"))


def reaction_drilldown(spark: SparkSession, data_dir: str, reaction: str = "hypersensitivity", k: int = 15) -> DataFrame:
    """For reports with a matching reaction: reports per outcome (all) and the
    ``k`` industries involved in most reports, each ranked within its kind."""
    raw = _raw(spark, data_dir)
    hits = raw.filter(_matching(reaction))
    outcomes = hits.select("report_number", F.explode("outcomes").alias("term")).filter(F.col("term").isNotNull())
    outcomes = outcomes.distinct().groupBy("term").agg(F.count(F.lit(1)).alias("reports")).withColumn("kind", F.lit("outcome"))
    inds = hits.select("report_number", F.explode(F.transform("products", lambda p: p.getField("industry_name"))).alias("term"))
    inds = inds.filter(F.col("term").isNotNull()).distinct().groupBy("term").agg(F.count(F.lit(1)).alias("reports")).withColumn(
        "kind", F.lit("industry"))
    both = outcomes.unionByName(inds)
    # Ranked per kind over per-term summaries (bounded by the distinct terms).
    w = Window.partitionBy("kind").orderBy(F.col("reports").desc(), F.col("term").asc())
    ranked = both.withColumn("rank", F.row_number().over(w).cast("int"))
    ranked = ranked.filter((F.col("kind") == "outcome") | (F.col("rank") <= k))
    return ranked.select("kind", "rank", "term", "reports")


def report_brand_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report, the product brand names in product order with NULLs removed."""
    docs = reports(spark, data_dir, ["products"])
    brands = F.filter(F.transform("products", lambda p: p.getField("name_brand")), lambda x: x.isNotNull())
    return docs.select("report_number", brands.alias("brands")).withColumn("n_brands", F.size("brands").cast("int"))


def reaction_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reports per display label (each run of letters capitalised), so
    case variants of a term count together."""
    raw = _raw(spark, data_dir)
    labels = raw.select("report_number", F.explode("reactions").alias("_t")).filter(F.col("_t").isNotNull())
    labels = labels.select("report_number", title_case(F.col("_t")).alias("label")).distinct()
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("reports"))


def reaction_cohort_profile(spark: SparkSession, data_dir: str, phrase: str = "abdominal pain", bins: int = 10) -> DataFrame:
    """For one reaction phrase, one long table ``(section, key, detail, value)``:
    year-by-outcome counts, age histograms per industry, and age statistics."""
    raw = _raw(spark, data_dir)
    hits = raw.filter(_matching(phrase))
    year_outcome = year_outcome_counts(spark, data_dir, phrase).select(
        F.lit("year_outcome").alias("section"), F.col("year").cast("string").alias("key"),
        F.col("outcome").alias("detail"), F.col("reports").cast("double").alias("value"))
    ages = hits.select(
        "report_number", age_in_years(F.col("consumer")).alias("age"),
        F.explode(F.array_distinct(F.filter(F.transform("products", lambda p: p.getField("industry_name")), lambda x: x.isNotNull()))).alias("industry_name"),
    ).filter(F.col("age").isNotNull()).distinct()
    hist = grouped_histogram(ages, "age", ["industry_name"], bins, shared=True, count_name="reports").select(
        F.lit("age_histogram").alias("section"), F.col("industry_name").alias("key"),
        F.format_string("%d:[%.2f,%.2f)", "bin", "lo", "hi").alias("detail"), F.col("reports").cast("double").alias("value"))
    per_report_age = hits.select("report_number", age_in_years(F.col("consumer")).alias("age")).filter(F.col("age").isNotNull()).distinct()
    stats = per_report_age.agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg("age").alias("mean"), F.percentile("age", F.lit(0.5)).alias("median"),
        F.stddev_samp("age").alias("std"), F.var_samp("age").alias("variance"), F.min("age").alias("min"), F.max("age").alias("max"))
    names = ["n", "mean", "median", "std", "variance", "min", "max"]
    stats = stats.select(F.explode(F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[F.col(n) for n in names]))).alias("detail", "value")).select(
        F.lit("age_stats").alias("section"), F.lit("age").alias("key"), "detail", "value")
    return year_outcome.unionByName(hist).unionByName(stats)


def report_volume(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Report volume overview as one long table ``(section, key, metric, value)``:
    the summary of daily counts, the peak days, reports per gender and the
    consumer-age statistics."""
    daily = _daily(spark, data_dir)
    d = describe(daily, ["reports"])
    figs = ["n", "mean", "std", "min", "q1", "median", "q3", "max"]
    summary = d.select(F.lit("daily_summary").alias("section"), F.lit("reports_per_day").alias("key"),
                       F.explode(F.map_from_arrays(F.array(*[F.lit(m) for m in figs]), F.array(*[F.col(m).cast("double") for m in figs]))).alias("metric", "value"))
    peaks = peak_report_days(spark, data_dir, k).select(F.lit("peak_days").alias("section"), F.col("day").cast("string").alias("key"),
                                                         F.lit("reports").alias("metric"), F.col("reports").cast("double").alias("value"))
    genders = consumer_gender_counts(spark, data_dir).select(F.lit("gender").alias("section"), F.col("gender").alias("key"),
                                                             F.lit("reports").alias("metric"), F.col("reports").cast("double").alias("value"))
    ages = consumer_age_stats(spark, data_dir)
    names = ["reports", "mean_age", "median_age", "mode_age"]
    ages = ages.select(F.explode(F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[F.col(n).cast("double") for n in names]))).alias("metric", "value")).select(
        F.lit("age").alias("section"), F.lit("consumer_age").alias("key"), "metric", "value")
    return summary.unionByName(peaks).unionByName(genders).unionByName(ages)


def industry_lookup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports, reactions and outcomes for every industry of the lookup, zero
    where it has no reports.

    A report counts once for an industry, with its distinct reactions and outcomes.
    """
    def terms(col: str) -> Column:
        return F.array_size(F.array_distinct(F.filter(col, lambda t: t.isNotNull())))

    docs = reports(spark, data_dir, ["products", "reactions", "outcomes"])
    involved = docs.select(F.explode(F.array_distinct("products.industry_code")).alias("industry_code"),
                           terms("reactions").alias("_r"), terms("outcomes").alias("_o"))
    counts = involved.groupBy("industry_code").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("_r").alias("reaction_total"), F.sum("_o").alias("outcome_total"))
    lookup = read_table(spark, data_dir, "industry").select("industry_code", "industry_name")
    return lookup.join(counts, "industry_code", "left").fillna(0, ["reports", "reaction_total", "outcome_total"])


def _gender_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(gender, age) of each report whose age is given in years."""
    docs = reports(spark, data_dir, ["consumer"])
    ages = docs.select(gender_or_not_reported(F.col("consumer")).alias("gender"), age_in_years(F.col("consumer")).alias("age"))
    return ages.filter(F.col("age").isNotNull())


def age_by_gender_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures and spread of consumer age in years per gender.

    Whiskers end at the furthest ages within 1.5 times the box; outliers lie beyond.
    """
    ages = _gender_ages(spark, data_dir)
    spread = ages.groupBy("gender").agg(
        F.count("age").alias("n"), F.avg("age").alias("mean"), F.var_samp("age").alias("variance"), F.stddev_samp("age").alias("std"))
    box = rank_quantiles(ages, ["age"], [0.25, 0.5, 0.75], ["gender"]).select(
        "gender", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    low, high = F.col("age") < F.col("q1") - reach, F.col("age") > F.col("q3") + reach
    # Ages are counted first, so the join meets each age of a gender once.
    limits = ages.groupBy("gender", "age").agg(F.count(F.lit(1)).alias("_n")).join(box, "gender").groupBy("gender").agg(
        F.min(F.when(~low, F.col("age"))).alias("lower_whisker"), F.max(F.when(~high, F.col("age"))).alias("upper_whisker"),
        F.sum(F.when(low | high, F.col("_n")).otherwise(0)).alias("outliers"))
    return spread.join(box, "gender").join(limits, "gender")


def age_histogram_by_gender(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Consumer-age histogram per gender on shared equal-width bins."""
    return grouped_histogram(_gender_ages(spark, data_dir), "age", ["gender"], bins, shared=True, count_name="reports")


def cohort_preview(spark: SparkSession, data_dir: str, phrase: str = "abdominal pain", n: int = 5) -> DataFrame:
    """The first and last ``n`` reports with a reaction that contains ``phrase``,
    by creation date and report number, with their outcomes and industries."""
    order = ["date_created", "report_number"]
    hits = _raw(spark, data_dir).filter(_matching(phrase)).select(
        "report_number", "date_created", "outcomes", F.col("products.industry_name").alias("industries"))
    hits = drop_copies(hits, ["report_number"])
    place = F.row_number().over(Window.orderBy(*order)).cast("int")  # over the n rows of one edge
    first, last = (edge_rows(hits, order, n, end).select(F.lit(end).alias("edge"), place.alias("position"), "*") for end in ("first", "last"))
    return first.unionByName(last)


def peak_day_causes(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """For each of the ``k`` busiest days, the brand, industry and reaction found
    in most of the day's reports (the first by name on ties), ignoring case."""
    days = peak_report_days(spark, data_dir, k).select("day", F.col("reports").alias("day_reports"))
    docs = reports(spark, data_dir, ["date_created", "products", "reactions"]).withColumn("day", parse_date(F.col("date_created")))
    kinds = {"brand": F.col("products.name_brand"), "industry": F.col("products.industry_name"), "reaction": F.col("reactions")}
    terms = F.array(*[F.struct(F.lit(kind).alias("kind"), F.array_distinct(F.transform(c, F.upper)).alias("terms")) for kind, c in kinds.items()])
    found = docs.join(days, "day").select("day", "day_reports", F.inline(terms)).select(
        "day", "day_reports", "kind", F.explode("terms").alias("term")).filter(F.col("term") != "")
    counts = found.groupBy("day", "day_reports", "kind", "term").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("day", "day_reports", "kind").agg(F.min(F.struct((-F.col("n")).alias("n"), "term")).alias("_t"))
    reported = -F.col("_t.n")
    return top.select("day", "kind", F.col("_t.term").alias("term"), reported.alias("term_reports"), "day_reports",
                      (reported / F.col("day_reports")).alias("share"))


def reaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often each reaction is reported with an industry's products than without them.

    ``ratio`` compares the reaction's share of the industry's reports with its
    share of all others; it is NULL where no other report has the reaction.
    """
    docs = reports(spark, data_dir, ["products", "reactions"]).select(
        F.array_distinct("products.industry_code").alias("codes"), F.array_distinct(F.transform("reactions", F.upper)).alias("terms"))
    industries = docs.select(F.explode("codes").alias("industry_code")).groupBy("industry_code").agg(F.count(F.lit(1)).alias("industry_reports"))
    reactions = docs.select(F.explode("terms").alias("reaction")).groupBy("reaction").agg(F.count(F.lit(1)).alias("reaction_reports"))
    pairs = docs.select(F.explode("codes").alias("industry_code"), "terms").select("industry_code", F.explode("terms").alias("reaction"))
    pairs = pairs.groupBy("industry_code", "reaction").agg(F.count(F.lit(1)).alias("pair_reports"))
    everything = fit_row(docs, {"n": F.count(F.lit(1))})["n"]
    inside = F.col("pair_reports") / F.col("industry_reports")
    outside = F.try_divide(F.col("reaction_reports") - F.col("pair_reports"), everything - F.col("industry_reports"))
    return pairs.join(industries, "industry_code").join(reactions, "reaction").select(
        "industry_code", "reaction", "pair_reports", "industry_reports", "reaction_reports", F.try_divide(inside, outside).alias("ratio"))


_REPORTS_SQL = "(SELECT DISTINCT ON (report_number) * FROM adverse_report)"
_PHRASE_SQL = r"""regexp_matches(r, '(^|[^\p{L}\p{Nd}])abdominal\s+pain($|[^\p{L}\p{Nd}])', 'i')"""
_YEARS_AGE_SQL = "CASE WHEN consumer.age_unit = 'year(s)' THEN TRY_CAST(nullif(trim(consumer.age), '') AS DOUBLE) END"
_GENDER_SQL = "CASE WHEN consumer.gender IS NULL OR trim(consumer.gender) = '' THEN 'Not Reported' ELSE consumer.gender END"

REPORT_NORMALIZE_SQL = """
SELECT report_number, try_strptime(date_created, '%Y%m%d')::DATE AS date_created,
  try_strptime(date_started, '%Y%m%d')::DATE AS date_started,
  year(try_strptime(date_created, '%Y%m%d'))::INTEGER AS year_created,
  TRY_CAST(nullif(trim(consumer.age), '') AS DOUBLE) AS consumer_age,
  consumer.age_unit AS consumer_age_unit, consumer.gender AS consumer_gender,
  coalesce(len(reactions), 0)::INTEGER AS n_reactions, coalesce(len(outcomes), 0)::INTEGER AS n_outcomes,
  coalesce(len(products), 0)::INTEGER AS n_products
FROM (SELECT DISTINCT ON (report_number) * FROM adverse_report)
"""

_DAILY_SQL = """
SELECT day, count(DISTINCT report_number)::BIGINT AS reports FROM (
  SELECT report_number, try_strptime(date_created, '%Y%m%d')::DATE AS day FROM adverse_report
) WHERE day IS NOT NULL GROUP BY day
"""

DAILY_REPORT_COUNTS_SQL = _DAILY_SQL

PEAK_REPORT_DAYS_SQL = f"""
SELECT day, reports, (row_number() OVER (ORDER BY reports DESC, day))::INTEGER AS peak_rank
FROM ({_DAILY_SQL}) QUALIFY peak_rank <= 25
"""

REACTION_TERM_COUNTS_SQL = """
SELECT term, count(DISTINCT report_number)::BIGINT AS reports
FROM (SELECT report_number, unnest(reactions) AS term FROM adverse_report) WHERE term IS NOT NULL GROUP BY term
"""

OUTCOME_TERM_COUNTS_SQL = """
SELECT term, count(DISTINCT report_number)::BIGINT AS reports
FROM (SELECT report_number, unnest(outcomes) AS term FROM adverse_report) WHERE term IS NOT NULL GROUP BY term
"""

CONSUMER_GENDER_COUNTS_SQL = f"""
SELECT gender, count(DISTINCT report_number)::BIGINT AS reports FROM (
  SELECT report_number, CASE WHEN g IN ('Female', 'Male') THEN g ELSE 'Other' END AS gender
  FROM (SELECT report_number, {_GENDER_SQL} AS g FROM adverse_report)
) GROUP BY gender
"""

CONSUMER_AGE_STATS_SQL = f"""
WITH a AS (SELECT DISTINCT report_number, {_YEARS_AGE_SQL} AS age FROM adverse_report),
q AS (SELECT age FROM a WHERE age IS NOT NULL),
m AS (SELECT age FROM q GROUP BY age ORDER BY count(*) DESC, age LIMIT 1)
SELECT count(*)::BIGINT AS reports, avg(age) AS mean_age, quantile_cont(age, 0.5) AS median_age,
  (SELECT age FROM m) AS mode_age FROM q
"""

INDUSTRY_BURDEN_SQL = f"""
WITH r AS (SELECT report_number, reactions, outcomes, products FROM {_REPORTS_SQL}),
pc AS (SELECT DISTINCT report_number, p.industry_code AS code,
         len(list_distinct(list_filter(reactions, lambda x: x IS NOT NULL))) AS nr,
         len(list_distinct(list_filter(outcomes, lambda x: x IS NOT NULL))) AS no
       FROM (SELECT *, unnest(products) AS p FROM r) WHERE p.industry_code IS NOT NULL),
t AS (SELECT code, count(*)::BIGINT AS reports, sum(nr)::BIGINT AS reaction_total, sum(no)::BIGINT AS outcome_total FROM pc GROUP BY code),
n AS (SELECT p.industry_code AS code, min(p.industry_name) AS name FROM (SELECT unnest(products) AS p FROM adverse_report)
      WHERE p.industry_code IS NOT NULL GROUP BY 1)
SELECT t.code AS industry_code, n.name AS industry_name, reports, reaction_total, outcome_total,
  (row_number() OVER (ORDER BY outcome_total DESC, t.code))::INTEGER AS outcome_rank
FROM t LEFT JOIN n ON n.code = t.code
"""

TERMS_BY_GENDER_SQL = f"""
WITH r AS (SELECT report_number, {_GENDER_SQL} AS g, reactions, outcomes FROM adverse_report),
t AS (SELECT report_number, g, 'reaction' AS kind, unnest(reactions) AS term FROM r
      UNION ALL SELECT report_number, g, 'outcome', unnest(outcomes) FROM r)
SELECT segment, kind, term, count(DISTINCT report_number)::BIGINT AS reports FROM (
  SELECT report_number, 'All' AS segment, kind, term FROM t UNION ALL SELECT report_number, g, kind, term FROM t
) WHERE term IS NOT NULL GROUP BY segment, kind, term
"""

TOP_REACTION_SHARE_SQL = f"""
WITH top AS (SELECT (row_number() OVER (ORDER BY reports DESC, term))::INTEGER AS rank, term, reports
             FROM ({REACTION_TERM_COUNTS_SQL}) QUALIFY rank <= 5)
SELECT rank, term, reports, 100.0 * reports / (SELECT sum(reports) FROM top) AS share_percent FROM top
"""

REACTIONS_ABOVE_MEDIAN_SQL = f"""
WITH c AS ({REACTION_TERM_COUNTS_SQL})
SELECT term, reports, 100.0 * (reports / (SELECT quantile_cont(reports, 0.5) FROM c) - 1.0) AS pct_above_median,
  reports >= (SELECT quantile_cont(reports, 0.75) FROM c) AS top_quartile
FROM c
"""

PHRASE_SEARCH_SQL = f"""
SELECT DISTINCT ON (report_number) report_number, date_created, reactions FROM adverse_report
WHERE len(list_filter(reactions, lambda r: {_PHRASE_SQL})) > 0
"""

INDUSTRY_SEARCH_SQL = """
SELECT DISTINCT report_number, date_created, len(list_filter(products, lambda p: p.industry_code = '54'))::INTEGER AS n_matching
FROM adverse_report WHERE len(list_filter(products, lambda p: p.industry_code = '54')) > 0
"""

YEAR_OUTCOME_COUNTS_SQL = f"""
WITH h AS (SELECT DISTINCT ON (report_number) * FROM adverse_report WHERE len(list_filter(reactions, lambda r: {_PHRASE_SQL})) > 0),
p AS (SELECT report_number, year(try_strptime(date_created, '%Y%m%d'))::INTEGER AS year,
        unnest(CASE WHEN len(outcomes) = 0 THEN [NULL] ELSE list_distinct(outcomes) END) AS outcome FROM h)
SELECT year, outcome, count(DISTINCT report_number)::BIGINT AS reports FROM p GROUP BY year, outcome
"""

PERIOD_TOP_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT ON (report_number) * FROM adverse_report
           WHERE try_strptime(date_started, '%Y%m%d')::DATE BETWEEN DATE '2004-01-01' AND DATE '2021-01-01'),
j AS (SELECT report_number, reaction, outcome, p.industry_name AS industry_name FROM (
        SELECT report_number, unnest(reactions) AS reaction FROM r) a
      JOIN (SELECT report_number, unnest(CASE WHEN len(outcomes) = 0 THEN [NULL] ELSE outcomes END) AS outcome FROM r) b USING (report_number)
      JOIN (SELECT report_number, unnest(products) AS p FROM r) c USING (report_number))
SELECT (row_number() OVER (ORDER BY count(*) DESC, industry_name ASC NULLS LAST, reaction ASC NULLS LAST))::INTEGER AS rank,
  industry_name, reaction, count(*)::BIGINT AS joined_rows, count(DISTINCT report_number)::BIGINT AS reports
FROM j GROUP BY industry_name, reaction QUALIFY rank <= 10
"""

AGE_HISTOGRAM_BY_INDUSTRY_SQL = f"""
WITH v AS (SELECT DISTINCT report_number, industry_name, age FROM (
    SELECT report_number, {_YEARS_AGE_SQL} AS age, unnest(list_distinct(list_filter(list_transform(products, lambda p: p.industry_name), lambda x: x IS NOT NULL))) AS industry_name
    FROM adverse_report) WHERE age IS NOT NULL),
b AS (SELECT CASE WHEN min(age) = max(age) THEN min(age) - 0.5 ELSE min(age) END AS lo,
             CASE WHEN min(age) = max(age) THEN max(age) + 0.5 ELSE max(age) END AS hi FROM v HAVING count(*) > 0),
w AS (SELECT lo, (hi - lo) / 10 AS width FROM b),
c AS (SELECT industry_name, least(greatest(floor((age - w.lo) / w.width)::INTEGER + 1, 1), 10) AS bin, count(*) AS n FROM v, w GROUP BY 1, 2)
SELECT i.industry_name, g.bin::INTEGER AS bin, w.lo + (g.bin - 1) * w.width AS lo, w.lo + g.bin * w.width AS hi,
  coalesce(c.n, 0)::BIGINT AS reports
FROM (SELECT DISTINCT industry_name FROM v) i CROSS JOIN w CROSS JOIN (SELECT unnest(range(1, 11)) AS bin) g
LEFT JOIN c ON c.industry_name = i.industry_name AND c.bin = g.bin
"""

AGE_DENSITY_BY_GENDER_SQL = f"""
WITH v AS (SELECT DISTINCT report_number, consumer.gender AS gender, {_YEARS_AGE_SQL} AS age FROM adverse_report),
a AS (SELECT * FROM v WHERE age IS NOT NULL),
b AS (SELECT min(age) AS lo, max(age) AS hi FROM a),
s AS (SELECT gender, count(*) AS n, stddev_samp(age) AS sd FROM a GROUP BY gender HAVING count(*) >= 2 AND stddev_samp(age) > 0),
g AS (SELECT s.gender, s.n, s.sd * pow(s.n::DOUBLE, -0.2) AS h, j, b.lo + j * (b.hi - b.lo) / 49 AS x
      FROM s, b, (SELECT unnest(range(0, 50)) AS j) t)
SELECT g.gender, g.j::INTEGER AS j, g.x,
  sum(exp(-(((g.x - a.age) / g.h) ^ 2) / 2) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN a ON a.gender IS NOT DISTINCT FROM g.gender GROUP BY g.gender, g.j, g.x, g.n, g.h
"""

OUTCOME_DRILLDOWN_SQL = """
WITH h AS (SELECT * FROM adverse_report WHERE list_contains(outcomes, 'Death'))
SELECT kind, term, count(DISTINCT report_number)::BIGINT AS reports FROM (
  SELECT report_number, 'industry' AS kind, unnest(list_transform(products, lambda p: p.industry_name)) AS term FROM h
  UNION ALL SELECT report_number, 'reaction', unnest(reactions) FROM h
) GROUP BY kind, term
"""

REACTION_DRILLDOWN_SQL = r"""
WITH h AS (SELECT * FROM adverse_report
           WHERE len(list_filter(reactions, lambda r: regexp_matches(r, '(^|[^\p{L}\p{Nd}])hypersensitivity($|[^\p{L}\p{Nd}])', 'i'))) > 0),
o AS (SELECT 'outcome' AS kind, term, count(DISTINCT report_number)::BIGINT AS reports
      FROM (SELECT report_number, unnest(outcomes) AS term FROM h) WHERE term IS NOT NULL GROUP BY term),
i AS (SELECT 'industry' AS kind, term, count(DISTINCT report_number)::BIGINT AS reports
      FROM (SELECT report_number, unnest(list_transform(products, lambda p: p.industry_name)) AS term FROM h) WHERE term IS NOT NULL GROUP BY term),
r AS (SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY reports DESC, term))::INTEGER AS rank, term, reports
      FROM (SELECT * FROM o UNION ALL SELECT * FROM i))
SELECT kind, rank, term, reports FROM r WHERE kind = 'outcome' OR rank <= 15
"""

REPORT_BRAND_LIST_SQL = f"""
SELECT report_number, list_filter(list_transform(products, lambda p: p.name_brand), lambda x: x IS NOT NULL) AS brands,
  len(list_filter(list_transform(products, lambda p: p.name_brand), lambda x: x IS NOT NULL))::INTEGER AS n_brands
FROM {_REPORTS_SQL}
"""


def reactions_by_industry(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Distinct reports per (product industry, reaction term), ranked within each
    industry; all terms by default, or the top ``k`` per industry."""
    from gristmill.operators.aggregate import term_counts_by

    raw = _raw(spark, data_dir)
    names = F.array_distinct(F.transform("products", lambda p: p.getField("industry_name")))
    out = term_counts_by(raw, "report_number", names, F.col("reactions"), k, "industry_name", "reaction")
    return out.select("industry_name", "rank", "reaction", "reports")


REACTIONS_BY_INDUSTRY_SQL = """
WITH r AS (SELECT DISTINCT report_number, industry_name, reaction FROM (
    SELECT report_number, unnest(list_transform(products, lambda p: p.industry_name)) AS industry_name, reactions FROM adverse_report)
  , unnest(reactions) AS t(reaction) WHERE industry_name IS NOT NULL AND reaction IS NOT NULL),
c AS (SELECT industry_name, reaction, count(*)::BIGINT AS reports FROM r GROUP BY 1, 2)
SELECT industry_name, (row_number() OVER (PARTITION BY industry_name ORDER BY reports DESC, reaction))::INTEGER AS rank, reaction, reports
FROM c
"""

INDUSTRY_LOOKUP_COUNTS_SQL = f"""
WITH u AS (SELECT report_number, len(list_distinct(reactions)) AS r, len(list_distinct(outcomes)) AS o,
             unnest(list_distinct(list_transform(products, lambda p: p.industry_code))) AS industry_code FROM {_REPORTS_SQL}),
c AS (SELECT industry_code, count(*) AS n, sum(r) AS r, sum(o) AS o FROM u GROUP BY 1)
SELECT i.industry_code, i.industry_name, coalesce(n, 0)::BIGINT AS reports, coalesce(r, 0)::BIGINT AS reaction_total,
  coalesce(o, 0)::BIGINT AS outcome_total FROM industry i LEFT JOIN c USING (industry_code)
"""

AGE_BY_GENDER_BOX_SQL = f"""
WITH v AS (SELECT {_GENDER_SQL} AS gender, {_YEARS_AGE_SQL} AS age FROM {_REPORTS_SQL} WHERE {_YEARS_AGE_SQL} IS NOT NULL),
q AS (SELECT gender, count(*) AS n, avg(age) AS mean, var_samp(age) AS variance, stddev_samp(age) AS std, quantile_cont(age, 0.25) AS q1,
        quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3 FROM v GROUP BY 1)
SELECT gender, n, mean, variance, std, q1, median, q3, min(age) FILTER (age >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(age) FILTER (age <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (age < q1 - 1.5 * (q3 - q1) OR age > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (gender) GROUP BY ALL
"""

COHORT_PREVIEW_SQL = f"""
WITH h AS (SELECT report_number, date_created, outcomes, list_transform(products, lambda p: p.industry_name) AS industries,
             row_number() OVER (ORDER BY date_created NULLS FIRST, report_number NULLS FIRST) AS i, count(*) OVER () AS n
           FROM {_REPORTS_SQL} WHERE len(list_filter(reactions, lambda r: {_PHRASE_SQL})) > 0)
SELECT 'first' AS edge, i::INTEGER AS position, report_number, date_created, outcomes, industries FROM h WHERE i <= 5
UNION ALL
SELECT 'last', (i - greatest(n - 5, 0))::INTEGER, report_number, date_created, outcomes, industries FROM h WHERE i > n - 5
"""

PEAK_DAY_CAUSES_SQL = f"""
WITH d AS (SELECT p.day, p.reports AS day_reports, r.* FROM ({PEAK_REPORT_DAYS_SQL}) p
           JOIN {_REPORTS_SQL} r ON CAST(try_strptime(r.date_created, '%Y%m%d') AS DATE) = p.day),
t AS (SELECT day, day_reports, report_number, 'brand' AS kind, upper(unnest(list_transform(products, lambda p: p.name_brand))) AS term FROM d
      UNION SELECT day, day_reports, report_number, 'industry', upper(unnest(list_transform(products, lambda p: p.industry_name))) FROM d
      UNION SELECT day, day_reports, report_number, 'reaction', upper(unnest(reactions)) FROM d),
c AS (SELECT day, kind, term, count(*) AS term_reports, day_reports FROM t WHERE term <> '' GROUP BY ALL)
SELECT *, term_reports / day_reports AS share FROM c
QUALIFY row_number() OVER (PARTITION BY day, kind ORDER BY term_reports DESC, term) = 1
"""

REACTION_SIGNALS_SQL = f"""
WITH d AS (SELECT * FROM {_REPORTS_SQL}),
i AS (SELECT DISTINCT report_number, unnest(list_transform(products, lambda p: p.industry_code)) AS industry_code FROM d),
r AS (SELECT DISTINCT report_number, upper(unnest(reactions)) AS reaction FROM d),
p AS (SELECT industry_code, reaction, count(*) AS pair_reports FROM i JOIN r USING (report_number)
      WHERE industry_code IS NOT NULL AND reaction IS NOT NULL GROUP BY ALL),
ni AS (SELECT industry_code, count(*) AS industry_reports FROM i GROUP BY 1),
nr AS (SELECT reaction, count(*) AS reaction_reports FROM r GROUP BY 1)
SELECT industry_code, reaction, pair_reports, industry_reports, reaction_reports, (pair_reports / industry_reports)
  / nullif((reaction_reports - pair_reports) / nullif((SELECT count(*) FROM d) - industry_reports, 0), 0) AS ratio
FROM p JOIN ni USING (industry_code) JOIN nr USING (reaction)
"""

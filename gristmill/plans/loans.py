"""Loan-application preparation: profiling, cleaning, encoding, regions,
correlations and regional histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.functions.text import normalize_title
from gristmill.operators.aggregate import group_column_counts, null_profile, quantile_iqr
from gristmill.operators.changes import drop_copies
from gristmill.operators.distribution import correlation_matrix, grouped_histogram
from gristmill.operators.effects import expected_values
from gristmill.operators.features import drop_columns, drop_missing, fill_missing, label_codes, label_encode, one_hot
from gristmill.operators.reshape import map_groups
from gristmill.session import run_folder
from gristmill.sources.tables import read_table

# US regions by two-letter state code.
REGIONS = {
    "Midwest": ["IA", "IL", "IN", "MI", "MN", "MO", "OH", "WI"],
    "Northeast": ["CT", "DC", "DE", "MA", "ME", "NH", "NJ", "NY", "PA", "RI", "VT"],
    "Pacific": ["AK", "AZ", "CA", "HI", "ID", "NV", "OR", "UT", "WA"],
    "Plains": ["CO", "KS", "MT", "ND", "NE", "NM", "OK", "SD", "WY"],
    "South": ["AL", "AR", "FL", "GA", "KY", "LA", "MD", "MS", "NC", "SC", "TN", "TX", "VA", "WV"],
}
# Numeric measures used by the correlation and quartile reports.
MEASURES = [
    "emp_length", "annual_income", "debt_to_income", "total_credit_limit", "total_credit_utilized",
    "loan_amount", "term", "interest_rate", "installment", "balance",
]
# Delinquency gaps that mean "never happened" and are filled with 0.
ZERO_FILLED = ["months_since_last_delinq", "months_since_90d_late", "months_since_last_credit_inquiry",
               "num_accounts_120d_past_due"]
# Joint-application columns that are empty for individual applications.
JOINT_ONLY = ["annual_income_joint", "verification_income_joint", "debt_to_income_joint"]
# Text columns not used once the table is cleaned.
UNUSED = ["emp_title", "sub_grade", "issue_month"]
# Columns given integer codes.
LABEL_ENCODED = ["state", "loan_purpose", "grade"]
# Columns expanded into 0/1 indicator columns.
ONE_HOT = ["verified_income", "homeownership", "application_type", "loan_status", "initial_listing_status",
           "disbursement_method"]
# What is known of a loan before its rate is set: figures, and categories with an effect for each value.
RATE_FIGURES = ["emp_length", "annual_income", "debt_to_income", "delinq_2y", *ZERO_FILLED,
                "total_credit_limit", "total_credit_utilized", "loan_amount", "term"]
RATE_CATEGORIES = ["grade", "state", "homeownership", "verified_income", "loan_purpose", "application_type"]


def region_of(state):
    """Region of a state code; any other or NULL code gives NULL."""
    return map_groups(state, REGIONS)


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan rows with re-delivered copies (rows sharing ``loan_id``) removed."""
    return drop_copies(read_table(spark, data_dir, "loan"), ["loan_id"])


def loan_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the stored table: type, rows, NULLs and NULL percentage."""
    return null_profile(read_table(spark, data_dir, "loan"), with_types=True)


def clean_loans(df: DataFrame) -> DataFrame:
    """Zero-fill delinquency gaps, drop rows still incomplete (ignoring the
    joint-only columns), then drop the joint-only and unused columns."""
    filled = fill_missing(df, {c: 0.0 for c in ZERO_FILLED})
    required = [c for c in filled.columns if c not in JOINT_ONLY]
    return drop_columns(drop_missing(filled, required), JOINT_ONLY + UNUSED)


def loan_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned loan table, one row per surviving loan."""
    return clean_loans(loans(spark, data_dir))


def loan_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes 0..m-1 for the sorted distinct values of state, purpose and grade."""
    return label_codes(read_table(spark, data_dir, "loan").select(*LABEL_ENCODED), LABEL_ENCODED)


def loan_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned loans with one 0/1 column per level of the six categorical columns, which it replaces."""
    return one_hot(loan_clean(spark, data_dir), ONE_HOT)


def loan_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct loans per US region (NULL for other or missing states)."""
    r = loans(spark, data_dir).select(region_of(F.col("state")).alias("region"), "loan_id")
    return r.groupBy("region").agg(F.count_distinct("loan_id").alias("loans"))


def loan_amount_by_region_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Loan-amount histogram per region on each region's own equal-width bins."""
    r = loans(spark, data_dir).select(region_of(F.col("state")).alias("region"), "loan_amount")
    return grouped_histogram(r.filter(F.col("region").isNotNull()), "loan_amount", ["region"], bins, count_name="loans")


def loan_column_counts_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL count of every loan column within each region (NULL region included)."""
    df = loans(spark, data_dir)
    cols = list(df.columns)
    return group_column_counts(df.withColumn("region", region_of(F.col("state"))), ["region"], cols)


def employer_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per normalised employer title (case, spacing, digits and . , ' - / ignored)."""
    df = loans(spark, data_dir).select("loan_id", normalize_title(F.col("emp_title")).alias("title"))
    df = df.filter(F.col("title").isNotNull() & (F.col("title") != ""))
    return df.groupBy("title").agg(F.count_distinct("loan_id").alias("loans"))


def loan_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r and pair count for every ordered pair of the ten measures."""
    return correlation_matrix(loans(spark, data_dir), MEASURES)


def loan_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and third quartiles and IQR of the ten measures."""
    return quantile_iqr(loans(spark, data_dir), MEASURES)


def loan_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole preparation, written as three tables; returns the first.

    ``loans`` has the cleaned loans, ready for a model: their region, integer
    codes for state, purpose and grade, and a 0/1 column for each level of the
    other categories.  ``correlations`` has Pearson's r for all pairs of
    measures, ``amounts_by_region`` a histogram of loan amounts for each region.
    """
    out_dir = out_dir or run_folder(spark, "loan_features")
    clean = loan_clean(spark, data_dir).withColumn("region", region_of(F.col("state")))
    clean.write.parquet(f"{out_dir}/clean")
    clean = spark.read.schema(clean.schema).parquet(f"{out_dir}/clean")
    one_hot(label_encode(clean, LABEL_ENCODED), ONE_HOT).write.parquet(f"{out_dir}/loans")
    correlation_matrix(clean, MEASURES).write.parquet(f"{out_dir}/correlations")
    regional = clean.select("region", "loan_amount").filter(F.col("region").isNotNull())
    grouped_histogram(regional, "loan_amount", ["region"], 10, count_name="loans").write.parquet(f"{out_dir}/amounts_by_region")
    return spark.read.parquet(f"{out_dir}/loans")


def loan_expected_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned loan's interest rate beside the one to expect from its grade, borrower and size.

    Large differences are loans priced out of line.  The expected rate is fitted
    by least squares over all cleaned loans.
    """
    clean = loan_clean(spark, data_dir).select("loan_id", "interest_rate", *RATE_FIGURES, *RATE_CATEGORIES)
    folder = run_folder(spark, "loan_rates")
    clean.write.parquet(folder)
    clean = spark.read.schema(clean.schema).parquet(folder)
    return expected_values(clean, "interest_rate", RATE_FIGURES, RATE_CATEGORIES, "expected_rate").select("loan_id", "interest_rate", "expected_rate")


_LOANS_SQL = "(SELECT DISTINCT * FROM loan)"

_REGION_CASE_SQL = "CASE " + " ".join(
    f"WHEN state IN ({', '.join(repr(s) for s in states)}) THEN '{region}'" for region, states in REGIONS.items()
) + " END"

LOAN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, '{t}' AS data_type, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS nulls, "
    f"100.0 * count(*) FILTER (WHERE {name} IS NULL) / count(*) AS null_percent FROM loan"
    for name, t in [
        ("loan_id", "bigint"), ("emp_title", "string"), ("emp_length", "double"), ("state", "string"),
        ("homeownership", "string"), ("annual_income", "double"), ("verified_income", "string"),
        ("debt_to_income", "double"), ("annual_income_joint", "double"), ("verification_income_joint", "string"),
        ("debt_to_income_joint", "double"), ("delinq_2y", "bigint"), ("months_since_last_delinq", "double"),
        ("months_since_90d_late", "double"), ("months_since_last_credit_inquiry", "double"),
        ("num_accounts_120d_past_due", "double"), ("total_credit_limit", "double"), ("total_credit_utilized", "double"),
        ("loan_purpose", "string"), ("application_type", "string"), ("loan_amount", "bigint"), ("term", "bigint"),
        ("interest_rate", "double"), ("installment", "double"), ("grade", "string"), ("sub_grade", "string"),
        ("issue_month", "string"), ("loan_status", "string"), ("initial_listing_status", "string"),
        ("disbursement_method", "string"), ("balance", "double"),
    ]
)

LOAN_CLEAN_SQL = f"""
SELECT * EXCLUDE (annual_income_joint, verification_income_joint, debt_to_income_joint, emp_title, sub_grade, issue_month)
FROM (SELECT * REPLACE (coalesce(months_since_last_delinq, 0) AS months_since_last_delinq,
                        coalesce(months_since_90d_late, 0) AS months_since_90d_late,
                        coalesce(months_since_last_credit_inquiry, 0) AS months_since_last_credit_inquiry,
                        coalesce(num_accounts_120d_past_due, 0) AS num_accounts_120d_past_due) FROM {_LOANS_SQL})
WHERE COLUMNS(* EXCLUDE (annual_income_joint, verification_income_joint, debt_to_income_joint)) IS NOT NULL
"""

LOAN_LABEL_CODES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, v AS value, (row_number() OVER (ORDER BY v::BLOB) - 1)::INTEGER AS code "
    f"FROM (SELECT DISTINCT {c} AS v FROM loan WHERE {c} IS NOT NULL)"
    for c in LABEL_ENCODED
)

LOAN_REGIONS_SQL = f"""
SELECT {_REGION_CASE_SQL} AS region, count(DISTINCT loan_id)::BIGINT AS loans FROM loan GROUP BY 1
"""

LOAN_AMOUNT_BY_REGION_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_REGION_CASE_SQL} AS region, loan_amount::DOUBLE AS x FROM {_LOANS_SQL} WHERE loan_amount IS NOT NULL),
b AS (SELECT region, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v WHERE region IS NOT NULL GROUP BY region),
w AS (SELECT region, lo, (hi - lo) / 10 AS width FROM b),
c AS (SELECT v.region, least(greatest(floor((v.x - w.lo) / w.width)::INTEGER + 1, 1), 10) AS bin, count(*) AS n
      FROM v JOIN w ON v.region = w.region GROUP BY 1, 2)
SELECT w.region, g.bin::INTEGER AS bin, w.lo + (g.bin - 1) * w.width AS lo, w.lo + g.bin * w.width AS hi,
  coalesce(c.n, 0)::BIGINT AS loans
FROM w CROSS JOIN (SELECT unnest(range(1, 11)) AS bin) g LEFT JOIN c ON c.region = w.region AND c.bin = g.bin
"""

EMPLOYER_TITLE_COUNTS_SQL = f"""
SELECT title, count(DISTINCT loan_id)::BIGINT AS loans FROM (
  SELECT loan_id, upper(trim(regexp_replace(regexp_replace(regexp_replace(emp_title, '[0-9]', '', 'g'), '[.,''/-]', '', 'g'), '\\s+', ' ', 'g'))) AS title
  FROM {_LOANS_SQL} WHERE emp_title IS NOT NULL
) WHERE title <> '' GROUP BY title
"""

LOAN_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, regr_count({b}, {a})::BIGINT AS n, "
    f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM {_LOANS_SQL}"
    for a in MEASURES
    for b in MEASURES
)

LOAN_QUARTILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS measure, quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.75) AS q3, "
    f"quantile_cont({c}::DOUBLE, 0.75) - quantile_cont({c}::DOUBLE, 0.25) AS iqr FROM {_LOANS_SQL}"
    for c in MEASURES
)


def loan_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest-rate count, mean, sample deviation, min, quartiles and max per loan grade."""
    from gristmill.operators.aggregate import describe

    d = describe(loans(spark, data_dir), ["interest_rate"], keys=["grade"])
    return d.drop("measure")


LOAN_RATE_BY_GRADE_SQL = f"""
SELECT grade, count(interest_rate)::BIGINT AS n, avg(interest_rate) AS mean, stddev_samp(interest_rate) AS std,
  min(interest_rate) AS min, quantile_cont(interest_rate, 0.25) AS q1, quantile_cont(interest_rate, 0.5) AS median,
  quantile_cont(interest_rate, 0.75) AS q3, max(interest_rate) AS max
FROM {_LOANS_SQL} GROUP BY grade
"""

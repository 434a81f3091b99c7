"""Declared schemas of the input tables.

Jobs read with these schemas instead of inferring them, so a changed file
fails loudly at the scan rather than producing silently different types.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ACTOR = _schema(("actor_id", LongType()), ("first_name", StringType()), ("last_name", StringType()))

FILM = _schema(
    ("film_id", LongType()),
    ("title", StringType()),
    ("description", StringType()),
    ("release_year", IntegerType()),
    ("rental_duration", IntegerType()),
    ("rental_rate", DecimalType(4, 2)),
    ("length", IntegerType()),
    ("replacement_cost", DecimalType(5, 2)),
    ("rating", StringType()),
    ("category", StringType()),
    ("actors", ArrayType(ACTOR)),
)

RENTER = _schema(
    ("customer_id", LongType()),
    ("store_id", IntegerType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("country", StringType()),
    ("active", BooleanType()),
    ("create_date", TimestampNTZType()),
)

RENTAL = _schema(
    ("rental_id", LongType()),
    ("rental_date", TimestampNTZType()),
    ("film_id", LongType()),
    ("customer_id", LongType()),
    ("staff_id", IntegerType()),
    ("return_date", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

PAYMENT = _schema(
    ("payment_id", LongType()),
    ("customer_id", LongType()),
    ("staff_id", IntegerType()),
    ("rental_id", LongType()),
    ("amount", DecimalType(5, 2)),
    ("payment_date", TimestampNTZType()),
)

GAME_PURCHASE = _schema(
    ("purchase_id", LongType()),
    ("sn", StringType()),
    ("age", IntegerType()),
    ("gender", StringType()),
    ("item_id", LongType()),
    ("item_name", StringType()),
    ("price", DoubleType()),
)

CONSUMER = _schema(("age", StringType()), ("age_unit", StringType()), ("gender", StringType()))
PRODUCT = _schema(
    ("role", StringType()),
    ("name_brand", StringType()),
    ("industry_code", StringType()),
    ("industry_name", StringType()),
)

ADVERSE_REPORT = _schema(
    ("report_number", StringType()),
    ("date_created", StringType()),
    ("date_started", StringType()),
    ("consumer", CONSUMER),
    ("outcomes", ArrayType(StringType())),
    ("reactions", ArrayType(StringType())),
    ("products", ArrayType(PRODUCT)),
)

LISTING = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("host_id", LongType()),
    ("host_name", StringType()),
    ("neighbourhood", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("room_type", StringType()),
    ("price", DoubleType()),
    ("minimum_nights", LongType()),
    ("number_of_reviews", LongType()),
    ("last_review", StringType()),
    ("reviews_per_month", DoubleType()),
    ("calculated_host_listings_count", LongType()),
    ("availability_365", LongType()),
)

LOAN = _schema(
    ("loan_id", LongType()),
    ("emp_title", StringType()),
    ("emp_length", DoubleType()),
    ("state", StringType()),
    ("homeownership", StringType()),
    ("annual_income", DoubleType()),
    ("verified_income", StringType()),
    ("debt_to_income", DoubleType()),
    ("annual_income_joint", DoubleType()),
    ("verification_income_joint", StringType()),
    ("debt_to_income_joint", DoubleType()),
    ("delinq_2y", LongType()),
    ("months_since_last_delinq", DoubleType()),
    ("months_since_90d_late", DoubleType()),
    ("months_since_last_credit_inquiry", DoubleType()),
    ("num_accounts_120d_past_due", DoubleType()),
    ("total_credit_limit", DoubleType()),
    ("total_credit_utilized", DoubleType()),
    ("loan_purpose", StringType()),
    ("application_type", StringType()),
    ("loan_amount", LongType()),
    ("term", LongType()),
    ("interest_rate", DoubleType()),
    ("installment", DoubleType()),
    ("grade", StringType()),
    ("sub_grade", StringType()),
    ("issue_month", StringType()),
    ("loan_status", StringType()),
    ("initial_listing_status", StringType()),
    ("disbursement_method", StringType()),
    ("balance", DoubleType()),
)

BOTTLE_MEASURES = (
    "r_pres", "r_temp", "r_potemp", "r_salinity", "r_sigma", "r_sva", "r_dynht", "r_o2",
    "r_o2sat", "r_sio3", "r_po4", "r_no3", "r_no2", "r_nh4", "r_chla", "r_phaeo",
)

BOTTLE = _schema(
    ("btl_id", LongType()),
    ("cst_id", LongType()),
    ("depth_m", DoubleType()),
    *[(m, DoubleType()) for m in BOTTLE_MEASURES],
    ("quarter", IntegerType()),
)

TEMP_READING = _schema(
    ("station_id", LongType()),
    ("city", StringType()),
    ("reading_time", StringType()),
    ("temp_k", DoubleType()),
)

WEATHER_REPLY = _schema(
    ("reply_id", LongType()),
    ("point_lat", DoubleType()),
    ("point_lon", DoubleType()),
    ("city_query", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

CELL_FEATURES = tuple(f"f{i:02d}" for i in range(1, 31))

CELL_SAMPLE = _schema(
    ("sample_id", LongType()),
    *[(f, DoubleType()) for f in CELL_FEATURES],
    ("label", IntegerType()),
)

STAFF = _schema(
    ("staff_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("country", StringType()),
)

TABLES = {
    "staff": STAFF,
    "film": FILM,
    "renter": RENTER,
    "rental": RENTAL,
    "payment": PAYMENT,
    "game_purchase": GAME_PURCHASE,
    "adverse_report": ADVERSE_REPORT,
    "listing": LISTING,
    "loan": LOAN,
    "bottle": BOTTLE,
    "temp_reading": TEMP_READING,
    "weather_reply": WEATHER_REPLY,
    "cell_sample": CELL_SAMPLE,
}

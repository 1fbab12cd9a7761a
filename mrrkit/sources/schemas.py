"""Declared schemas of the raw sources. Sources are read with these, never inferred."""

from pyspark.sql import types as T

CHECKOUTS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("subscription_id", T.StringType()),
    T.StructField("order_date", T.TimestampType()),
    T.StructField("gross_amount", T.DoubleType()),
    T.StructField("checkout_metadata", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SUBSCRIPTIONS_SCHEMA = T.StructType([
    T.StructField("subscription_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("plan_name", T.StringType()),
    T.StructField("number_of_licenses", T.LongType()),
    T.StructField("start_date", T.TimestampType()),
    T.StructField("end_date", T.TimestampType()),
])

APP_USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("signup_date", T.StringType()),
])

# A users export read from CSV: every column is text.
USERS_TEXT_SCHEMA = APP_USERS_SCHEMA

COUNTRY_ALIASES_SCHEMA = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("country", T.StringType()),
])

SOURCE_SCHEMAS = {
    "checkouts": CHECKOUTS_SCHEMA,
    "subscriptions": SUBSCRIPTIONS_SCHEMA,
    "app_users": APP_USERS_SCHEMA,
    "country_aliases": COUNTRY_ALIASES_SCHEMA,
}

"""Staging: type the raw sources without judging them.

Each function keeps the rows it is given (``clean_orders`` drops only rows that
are identical after typing) so that the quality checks can see every problem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.dates import parse_day_month_year, utc_date
from mrrkit.functions.metadata import metadata_text_fields, typed_metadata_fields
from mrrkit.operators.sizing import broadcast_if_small
from mrrkit.operators.sqlparts import utc_day, with_ctes

CLEAN_ORDER_COLUMNS = ["order_id", "subscription_id", "order_date", "gross_amount", "currency", "exchange_rate",
                       "tax_percentage"]


def stage_order_rows(checkouts: DataFrame, *keep: str) -> DataFrame:
    """Typed checkout rows before de-duplication (one output row per input row), with the raw columns to ``keep``."""
    dtype = checkouts.schema["order_date"].dataType
    # The JSON text is parsed once in its own projection; the fields are read from that struct.
    parsed = checkouts.select("order_id", "subscription_id", "order_date", "gross_amount",
                              metadata_text_fields("checkout_metadata").alias("_meta"), *keep)
    currency, rate, tax = typed_metadata_fields("_meta")
    return parsed.select(
        F.col("order_id"),
        F.col("subscription_id"),
        utc_date("order_date", dtype).alias("order_date"),
        F.col("gross_amount"),
        currency,
        rate,
        F.coalesce(tax, F.lit(0.0)).alias("tax_percentage"),
        *keep,
    )


def clean_orders(checkouts: DataFrame) -> DataFrame:
    """Staged orders: dated, metadata parsed, tax defaulted to 0, identical rows kept once.

    De-duplication is over all seven staged columns, so two rows that differ
    only in time of day or in null versus zero tax collapse, while two versions
    of one order id with different amounts both stay (the uniqueness check then
    reports them). The distinct runs as a partial aggregate on each partition
    before the shuffle, so repeated rows never cross the network twice.
    """
    return stage_order_rows(checkouts).distinct()


def clean_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Staged subscriptions: plan lower-cased (not trimmed), licences as bigint, dates in UTC; every row kept."""
    start_type = subscriptions.schema["start_date"].dataType
    end_type = subscriptions.schema["end_date"].dataType
    return subscriptions.select(
        F.col("subscription_id"),
        F.col("customer_id"),
        F.lower("plan_name").alias("plan_name"),
        F.col("number_of_licenses").cast("long").alias("number_of_licenses"),
        utc_date("start_date", start_type).alias("start_date"),
        utc_date("end_date", end_type).alias("end_date"),
    )


def clean_users(app_users: DataFrame, country_aliases: DataFrame, date_format: str = "dd-MM-yyyy") -> DataFrame:
    """Staged users: country aliases replaced by their standard name, signup date parsed.

    An alias matches only when equal to the raw value (case and spaces count);
    anything else passes unchanged. The alias table is tiny, so it is broadcast
    after its size is checked; repeated user rows are kept.
    """
    aliases = broadcast_if_small(
        country_aliases.select(F.col("alias").alias("_alias"), F.col("country").alias("_standard")))
    joined = app_users.join(aliases, app_users["country"] == aliases["_alias"], "left")
    return joined.select(
        F.col("user_id"),
        F.col("first_name"),
        F.col("last_name"),
        F.col("email"),
        F.when(F.col("_alias").isNotNull(), F.col("_standard")).otherwise(F.col("country")).alias("country"),
        parse_day_month_year("signup_date", date_format).alias("signup_date"),
    )


def _meta(field: str) -> str:
    return f"CASE WHEN json_valid(checkout_metadata) THEN json_extract_string(checkout_metadata, '$.{field}') END"


_STAGED_COLUMNS = f"""order_id, subscription_id, {utc_day('order_date')} AS order_date, gross_amount,
         {_meta('currency')} AS currency,
         TRY_CAST({_meta('exchange_rate')} AS DOUBLE) AS exchange_rate,
         COALESCE(TRY_CAST({_meta('tax_percentage')} AS DOUBLE), 0.0) AS tax_percentage"""

STAGED_ORDER_ROWS_CTE = f"""
staged_order_rows AS (
  SELECT {_STAGED_COLUMNS}
  FROM checkouts)
"""

LANDED_ORDER_ROWS_CTE = f"""
landed_order_rows AS (
  SELECT {_STAGED_COLUMNS}, loaded_at
  FROM checkouts)
"""

CLEAN_ORDERS_CTE = STAGED_ORDER_ROWS_CTE + """,
clean_orders AS (SELECT DISTINCT * FROM staged_order_rows)
"""

CLEAN_SUBSCRIPTIONS_CTE = f"""
clean_subscriptions AS (
  SELECT subscription_id, customer_id, lower(plan_name) AS plan_name,
         CAST(number_of_licenses AS BIGINT) AS number_of_licenses,
         {utc_day('start_date')} AS start_date, {utc_day('end_date')} AS end_date
  FROM subscriptions)
"""

CLEAN_USERS_CTE = """
clean_users AS (
  SELECT u.user_id, u.first_name, u.last_name, u.email,
         CASE WHEN a.alias IS NOT NULL THEN a.country ELSE u.country END AS country,
         CASE WHEN regexp_full_match(u.signup_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(TRY_STRPTIME(u.signup_date, '%d-%m-%Y') AS DATE) END AS signup_date
  FROM app_users u LEFT JOIN country_aliases a ON u.country = a.alias)
"""

STAGING_CTES = ",".join([CLEAN_ORDERS_CTE, CLEAN_SUBSCRIPTIONS_CTE, CLEAN_USERS_CTE])

CLEAN_ORDERS_SQL = with_ctes(CLEAN_ORDERS_CTE, select="SELECT * FROM clean_orders")
CLEAN_SUBSCRIPTIONS_SQL = with_ctes(CLEAN_SUBSCRIPTIONS_CTE, select="SELECT * FROM clean_subscriptions")
CLEAN_USERS_SQL = with_ctes(CLEAN_USERS_CTE, select="SELECT * FROM clean_users")

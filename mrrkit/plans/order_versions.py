"""The dated history of orders: when each version of an order held.

A version is a distinct staged row. It holds from the first time it landed until the next version of its order lands; an
amount that is corrected thus closes the earlier row instead of standing beside it. The history is a stored table that
later loads merge into, see :mod:`mrrkit.plans.order_store`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrrkit.operators.sqlparts import with_ctes
from mrrkit.operators.staging import CLEAN_ORDER_COLUMNS, LANDED_ORDER_ROWS_CTE, stage_order_rows
from mrrkit.plans.order_store import landing_month, replace_months, same_row, with_touched_months
from mrrkit.session import shared_dir
from mrrkit.sources.tables import read_or_empty

VERSION_COLUMNS = [*CLEAN_ORDER_COLUMNS, "valid_from", "valid_to", "is_current"]
_DDL = ("order_id string, subscription_id string, order_date date, gross_amount double, currency string, exchange_rate double, "
        "tax_percentage double, valid_from timestamp, valid_to timestamp, is_current boolean, home date")


def order_versions(spark: SparkSession, table: str) -> DataFrame:
    """The stored history at ``table``."""
    return read_or_empty(spark, table, _DDL).select(*VERSION_COLUMNS)


def orders_as_of(spark: SparkSession, table: str, instant: str) -> DataFrame:
    """The staged orders as they stood at ``instant``, such as ``2025-06-30 00:00:00+00:00``."""
    t = F.lit(instant).cast("timestamp")
    held = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return order_versions(spark, table).where(held).select(*CLEAN_ORDER_COLUMNS)


def dated(versions: DataFrame) -> DataFrame:
    """Close each version when the next one of its order begins; those that begin together stay open together."""
    later = (Window.partitionBy("order_id").orderBy(F.unix_micros("valid_from"))
             .rangeBetween(1, Window.unboundedFollowing))
    return versions.withColumn("valid_to", F.min("valid_from").over(later)).withColumn("is_current", F.col("valid_to").isNull())


def merge_order_versions(checkouts: DataFrame, table: str) -> DataFrame:
    """Merge landed checkout rows into the history at ``table`` and return it.

    Loads may come in any order and may repeat: a version keeps the earliest landing seen. Without news nothing is written.
    """
    spark = checkouts.sparkSession
    shared_dir(spark)
    landed = (stage_order_rows(checkouts, "loaded_at").groupBy(*CLEAN_ORDER_COLUMNS)
              .agg(F.min("loaded_at").alias("valid_from")))
    stored = read_or_empty(spark, table, _DDL)
    known = same_row(landed, stored, CLEAN_ORDER_COLUMNS) & (stored["valid_from"] <= landed["valid_from"])
    new = landed.join(stored, known, "left_anti").checkpoint()
    if not new.isEmpty():
        month = landing_month("valid_from", new.schema["valid_from"].dataType)
        versions = stored.select(*CLEAN_ORDER_COLUMNS, "valid_from", "home")
        rows, months = with_touched_months(new.withColumn("home", month), versions)
        rows = rows.groupBy(*CLEAN_ORDER_COLUMNS, "home").agg(F.min("valid_from").alias("valid_from"))
        replace_months(dated(rows).select(*VERSION_COLUMNS, "home").checkpoint(), stored, table, months)
    return order_versions(spark, table)


ORDER_VERSIONS_SQL = with_ctes(LANDED_ORDER_ROWS_CTE, """
versions AS (
  SELECT * EXCLUDE (loaded_at), min(loaded_at) AS valid_from FROM landed_order_rows GROUP BY ALL)
""", select="""
SELECT v.*, min(n.valid_from) AS valid_to, min(n.valid_from) IS NULL AS is_current
FROM versions v LEFT JOIN (SELECT DISTINCT order_id, valid_from FROM versions) n
  ON n.order_id = v.order_id AND n.valid_from > v.valid_from
GROUP BY ALL
""")

"""Checking orders as they land: accepted ones go to one table, failing ones with their reasons to another.

Each staged order is in exactly one of the two tables. An order id must be unique, so a version that lands later moves the earlier one
into quarantine, too. The tables keep all rows of an order in one month, see :mod:`mrrkit.plans.order_store`: a batch reads
the months of its orders from both, checks them anew and replaces them in both. If a run breaks off between the two
writes, the same batch comes again after the restart and gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mrrkit.operators.sqlparts import with_ctes
from mrrkit.operators.staging import CLEAN_ORDER_COLUMNS, CLEAN_ORDERS_CTE, stage_order_rows
from mrrkit.plans.order_store import landing_month, replace_months, with_touched_months
from mrrkit.session import shared_dir
from mrrkit.sources.schemas import CHECKOUTS_SCHEMA
from mrrkit.sources.tables import read_or_empty
from mrrkit.streaming.jobs import landing_stream, run_stream

REQUIRED = ["exchange_rate", "gross_amount", "subscription_id"]
_DDL = ("order_id string, subscription_id string, order_date date, gross_amount double, currency string, exchange_rate double, "
        "tax_percentage double")


def accepted_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """The stored orders that pass every check."""
    return read_or_empty(spark, f"{output_dir}/accepted_orders", f"{_DDL}, home date").drop("home")


def quarantined_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """The stored orders that fail a check, with the names of the failed checks."""
    return read_or_empty(spark, f"{output_dir}/quarantined_orders", f"{_DDL}, reasons string, home date").drop("home")


def check_orders(orders: DataFrame) -> DataFrame:
    """Distinct staged ``orders`` with ``reasons``: the failed checks by name, separated by commas, or empty text."""
    again = orders.groupBy("order_id").count().where("count > 1").select(F.col("order_id").alias("_id"))
    checked = orders.join(again, orders["order_id"] == again["_id"], "left")
    failed = {c: F.col(c).isNull() for c in REQUIRED} | {"order_id": F.col("_id").isNotNull()}
    reasons = F.concat_ws(",", *[F.when(failed[name], F.lit(name)) for name in sorted(failed)])
    return checked.withColumn("reasons", reasons).drop("_id")


def sort_out(landed: DataFrame, output_dir: str) -> None:
    """Merge landed checkout rows into the tables of accepted and quarantined orders under ``output_dir``."""
    spark = landed.sparkSession
    shared_dir(spark)
    month = landing_month("loaded_at", CHECKOUTS_SCHEMA["loaded_at"].dataType)
    new = stage_order_rows(landed, "loaded_at").groupBy(*CLEAN_ORDER_COLUMNS).agg(F.min(month).alias("home"))
    accepted, quarantined = [read_or_empty(spark, f"{output_dir}/{name}", f"{ddl}, home date") for name, ddl in (
        ("accepted_orders", _DDL), ("quarantined_orders", f"{_DDL}, reasons string"))]
    rows, months = with_touched_months(new, accepted.unionByName(quarantined.drop("reasons")))
    checked = check_orders(rows.distinct()).checkpoint()
    columns = [*CLEAN_ORDER_COLUMNS, "home"]
    replace_months(checked.where("reasons <> ''").select(*CLEAN_ORDER_COLUMNS, "reasons", "home"), quarantined,
                   f"{output_dir}/quarantined_orders", months)
    replace_months(checked.where("reasons = ''").select(*columns), accepted, f"{output_dir}/accepted_orders", months)


def stream_quarantine_orders(spark: SparkSession, landing_dir: str, output_dir: str, available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Sort out checkouts as they land; returns the quarantined orders.

    With ``available_now=False`` the job goes on until ``stop()`` is called on the ``StreamingQuery`` that is returned.
    """
    stream = landing_stream(spark, landing_dir, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: sort_out(batch, output_dir))
    query = run_stream(writer, f"{output_dir}/quarantine_checkpoint", available_now)
    return quarantined_orders(spark, output_dir) if available_now else query


QUARANTINED_ORDERS_SQL = with_ctes(CLEAN_ORDERS_CTE, select="""
SELECT * FROM (
  SELECT *, concat_ws(',', CASE WHEN exchange_rate IS NULL THEN 'exchange_rate' END,
                      CASE WHEN gross_amount IS NULL THEN 'gross_amount' END,
                      CASE WHEN order_id IS NOT NULL AND count(*) OVER (PARTITION BY order_id) > 1 THEN 'order_id' END,
                      CASE WHEN subscription_id IS NULL THEN 'subscription_id' END) AS reasons
  FROM clean_orders)
WHERE reasons <> ''
""")

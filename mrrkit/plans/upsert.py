"""Merging newly landed checkouts into the stored revenue schedule instead of rebuilding it.

The store holds two tables, both partitioned by load batch: the staged
orders and the schedule rows they produced. A merge stages the new rows,
keeps those not already staged (see :mod:`mrrkit.plans.staged_store`),
spreads only those over their months and writes both tables' partitions for
the batch. Orders that were staged before their subscription arrived are
scheduled by the first merge that knows it. Re-running a batch rewrites the same
partitions, so the result is unchanged, and the union of all batches equals a
full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.operators.revenue import SCHEDULE_COLUMNS, SCHEDULE_DDL
from mrrkit.operators.staging import CLEAN_ORDER_COLUMNS, stage_order_rows
from mrrkit.plans.models import RevenueModels
from mrrkit.plans.staged_store import add_batch, read_staged
from mrrkit.sources.raw import RawSources
from mrrkit.sources.tables import read_or_empty, write_partitions


def _waiting_orders(spark: SparkSession, dimensions: RawSources, store_dir: str, batch: str) -> DataFrame:
    """Orders of other batches that have no schedule rows yet, but by now a subscription with a start date."""
    others = F.col("batch") != F.lit(batch)
    dated = dimensions.subscriptions.where(F.col("start_date").isNotNull()).select("subscription_id")
    scheduled = (read_or_empty(spark, f"{store_dir}/revenue_schedule", f"{SCHEDULE_DDL}, batch string")
                 .where(others & (F.col("subscription_month_number") == 0)).select("order_id", "subscription_id"))
    staged = read_staged(spark, f"{store_dir}/staged_orders").where(others)
    same = staged["order_id"].eqNullSafe(scheduled["order_id"]) & (staged["subscription_id"] == scheduled["subscription_id"])
    return (staged.join(scheduled, same, "left_anti")
            .join(dated, "subscription_id", "left_semi").select(*CLEAN_ORDER_COLUMNS))


def merge_checkouts(new_checkouts: DataFrame, dimensions: RawSources, store_dir: str, batch: str) -> DataFrame:
    """Merge raw checkout rows into the stored schedule under ``batch``; returns the schedule rows added."""
    fresh = add_batch(stage_order_rows(new_checkouts), f"{store_dir}/staged_orders", batch)
    waiting = _waiting_orders(new_checkouts.sparkSession, dimensions, store_dir, batch)
    orders = fresh.unionByName(waiting).checkpoint()
    added = RevenueModels(dimensions, orders=orders).schedule
    write_partitions(added.withColumn("batch", F.lit(batch)), f"{store_dir}/revenue_schedule", ["batch"])
    return added


def stored_schedule(spark: SparkSession, store_dir: str) -> DataFrame:
    """The merged schedule with the schedule's columns."""
    return read_or_empty(spark, f"{store_dir}/revenue_schedule", SCHEDULE_DDL).select(*SCHEDULE_COLUMNS)

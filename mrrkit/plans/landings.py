"""A stored revenue schedule that stays right while orders and subscriptions land in any order.

Each landing brings checkouts, subscriptions or both. An order whose subscription hasn't landed yet goes to a stored set of waiting
orders; the landing that brings the subscription schedules it. A landing therefore schedules its own orders whose subscription is
known, and those waiting orders of other landings whose subscription it brings. All tables are partitioned by landing, so a
landing that is repeated replaces its own partitions with the same rows, and the union of all landings equals a schedule
that is built at once from everything that has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrrkit.functions.money import cents, from_cents
from mrrkit.operators.revenue import SCHEDULE_COLUMNS, SCHEDULE_DDL
from mrrkit.operators.sizing import broadcast_if_small
from mrrkit.operators.staging import CLEAN_ORDER_COLUMNS, stage_order_rows
from mrrkit.plans.models import RevenueModels
from mrrkit.plans.staged_store import add_batch, read_staged
from mrrkit.sources.raw import RawSources
from mrrkit.sources.schemas import SUBSCRIPTIONS_SCHEMA
from mrrkit.sources.tables import read_or_empty, write_partitions

_ORDERS_DDL = ("order_id string, subscription_id string, order_date date, gross_amount double, currency string, "
               "exchange_rate double, tax_percentage double, landing string")


def _landed_subscriptions(spark: SparkSession, store_dir: str) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SUBSCRIPTIONS_SCHEMA.fields)
    return read_or_empty(spark, f"{store_dir}/subscriptions", f"{schema}, landing string")


def _waiting(spark: SparkSession, store_dir: str) -> DataFrame:
    """Orders that landed before their subscription, also those that have been scheduled since."""
    return read_or_empty(spark, f"{store_dir}/waiting_orders", _ORDERS_DDL)


def _first_landed(landed: DataFrame, orders: DataFrame) -> DataFrame:
    """The landed subscriptions that ``orders`` pay for; of one that landed more than once, the first landing counts.

    A landing pays for few of all subscriptions that have landed so far, so the others are left out before anything else.
    """
    paid = broadcast_if_small(orders.select("subscription_id").distinct())
    first = F.min("landing").over(Window.partitionBy("subscription_id"))
    return landed.join(paid, "subscription_id", "left_semi").withColumn("first", first).where("landing = first").drop("first")


def land(sources: RawSources, store_dir: str, landing: str) -> None:
    """Merge one landing into the store: its ``checkouts`` and ``subscriptions``, with users and aliases as they stand.

    ``landing`` names it; names sort in the order of landing. A subscription that lands again doesn't change what its
    first landing has scheduled. Orders without subscription_id neither wait nor get scheduled.
    """
    spark = sources.checkouts.sparkSession
    up_to = F.col("landing") <= F.lit(landing)
    this = F.col("landing") == F.lit(landing)
    write_partitions(sources.subscriptions.withColumn("landing", F.lit(landing)), f"{store_dir}/subscriptions", ["landing"])
    landed = _landed_subscriptions(spark, store_dir).where(up_to)

    fresh = add_batch(stage_order_rows(sources.checkouts), f"{store_dir}/staged_orders", landing).where("subscription_id is not null")
    # What earlier landings left waiting can only wait for a subscription that this one brings.
    waited = (_waiting(spark, store_dir).where(up_to & ~this).select(*CLEAN_ORDER_COLUMNS)
              .join(landed.where(this).select("subscription_id"), "subscription_id", "left_semi").checkpoint())
    orders = fresh.withColumn("waited", F.lit(False)).unionByName(waited.withColumn("waited", F.lit(True)))
    subscriptions = _first_landed(landed, orders).checkpoint()
    placed = orders.join(subscriptions.select("subscription_id", "landing").distinct(), "subscription_id", "left").checkpoint()

    alone = placed.where(F.col("landing").isNull() & ~F.col("waited"))
    write_partitions(alone.select(*CLEAN_ORDER_COLUMNS).withColumn("landing", F.lit(landing)), f"{store_dir}/waiting_orders",
                     ["landing"])
    ready = placed.where(this | (F.col("landing").isNotNull() & ~F.col("waited"))).select(*CLEAN_ORDER_COLUMNS)
    schedule = RevenueModels(sources.replace(subscriptions=subscriptions.drop("landing")), orders=ready).schedule
    write_partitions(schedule.withColumn("landing", F.lit(landing)), f"{store_dir}/revenue_schedule", ["landing"])


def landed_schedule(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored revenue schedule."""
    return read_or_empty(spark, f"{store_dir}/revenue_schedule", f"{SCHEDULE_DDL}, landing string").select(*SCHEDULE_COLUMNS)


def waiting_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """The staged orders whose subscription hasn't landed yet."""
    known = _landed_subscriptions(spark, store_dir).select("subscription_id")
    return _waiting(spark, store_dir).join(known, "subscription_id", "left_anti").select(*CLEAN_ORDER_COLUMNS)


def landing_state(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row on the store as it stands: staged and waiting orders, schedule rows and their MRR."""
    staged = read_staged(spark, f"{store_dir}/staged_orders").agg(F.count("*").alias("staged_orders"))
    waiting = waiting_orders(spark, store_dir).agg(F.count("*").alias("waiting_orders"))
    schedule = landed_schedule(spark, store_dir).agg(
        F.count("*").alias("schedule_rows"), from_cents(F.coalesce(F.sum(cents("monthly_mrr")), F.lit(0))).alias("scheduled_mrr"))
    parts = staged.unionByName(waiting, allowMissingColumns=True).unionByName(schedule, allowMissingColumns=True)
    return parts.agg(*[F.max(c).alias(c) for c in parts.columns])

"""Incremental state behind the streaming monthly bridge.

Three stored tables, each partitioned by the batch that wrote it:

* ``paid_subscriptions``: the subscriptions that each batch's new orders pay
  for, with the instalments these orders add, partitioned by a hash bucket of
  the customer and by batch. Spread over their months and summed, all batches
  give the customer-month table, because sums and maxima can be combined in any
  order.
* ``spine_months``: the reporting months each batch's new orders touch.
* ``bridge_state``: after each batch, the bridge's six measures in cents and
  the number of movement rows per month.

A batch normally recomputes movements only for the customers it touched: the
bridge is a sum over customers, so it subtracts those customers' movements as
they were before the batch and adds them as they are now. When the batch adds
a reporting month the spine changes for everyone, and the state is rebuilt
from the paid subscriptions (not from raw orders). A batch reads
only state written by earlier batches and overwrites its own partitions, so
a replayed batch gives the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.functions.money import cents, from_cents
from mrrkit.operators import movements
from mrrkit.operators.marts import BRIDGE_MEASURES
from mrrkit.operators.revenue import by_customer, subscription_schedule
from mrrkit.operators.sizing import broadcast_if_small
from mrrkit.plans.models import RevenueModels
from mrrkit.sources.raw import RawSources
from mrrkit.sources.tables import read_or_empty, write_partitions

PAID_DDL = ("subscription_id string, customer_id string, plan_name string, number_of_licenses bigint, "
            "subscription_start_month date, instalment bigint, paid_orders bigint, country string, bucket int, batch string")
# Customer hash buckets of the paid subscriptions: a batch that touches few customers reads only their buckets.
BUCKETS = 64
MONTHS_DDL = "reporting_month date, batch string"
STATE_DDL = ("reporting_month date, start_of_period_mrr bigint, new_mrr bigint, expansion_mrr bigint, "
             "contraction_mrr bigint, lost_mrr bigint, end_of_period_mrr bigint, movement_rows bigint, batch string")


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return read_or_empty(spark, path, ddl)


def _write_batch(df: DataFrame, path: str, batch: str, by: list[str] | None = None) -> None:
    write_partitions(df.withColumn("batch", F.lit(batch)), path, [*(by or []), "batch"], gather=by)


def _bucket() -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int")


def _bridge_counts(moves: DataFrame) -> DataFrame:
    sources = ["start_of_period", "new_mrr", "expansion_mrr", "contraction_mrr", "lost_mrr", "end_of_period"]
    return moves.groupBy("reporting_month").agg(
        *[F.sum(cents(s)).alias(d) for s, d in zip(sources, BRIDGE_MEASURES)],
        F.count(F.lit(1)).alias("movement_rows"))


def _moves(paid: DataFrame, spine: DataFrame) -> DataFrame:
    """Movements of the customers whose ``paid`` subscriptions these are, from all batches given."""
    months = subscription_schedule(by_customer(paid))
    return movements.mrr_movements(None, spine=spine, customer_months=movements.customer_month_cents(months))


def apply_orders(spark: SparkSession, new_orders: DataFrame, dimensions: RawSources, state_dir: str,
                 batch: str) -> DataFrame:
    """Fold the staged ``new_orders`` of ``batch`` into the bridge state; returns the current monthly bridge."""
    paid_path, months_path, state_path = (f"{state_dir}/paid_subscriptions", f"{state_dir}/spine_months",
                                          f"{state_dir}/bridge_state")
    new = RevenueModels(dimensions, orders=new_orders).paid_subscriptions.withColumn("bucket", _bucket()).checkpoint(eager=True)
    _write_batch(new, paid_path, batch, ["bucket"])
    _write_batch(subscription_schedule(new).select("reporting_month").distinct(), months_path, batch)

    paid = _read(spark, paid_path, PAID_DDL)
    before, upto = paid.where(F.col("batch") < batch), paid.where(F.col("batch") <= batch)
    months = _read(spark, months_path, MONTHS_DDL)
    months_before = {r[0] for r in months.where(F.col("batch") < batch).select("reporting_month").distinct().collect()}
    months_now = months_before | {r[0] for r in months.where(F.col("batch") == batch)
                                  .select("reporting_month").distinct().collect()}
    states = _read(spark, state_path, STATE_DDL).where(F.col("batch") < batch)
    last = states.agg(F.max("batch")).first()[0]
    spine = movements.month_spine(months.where(F.col("batch") <= batch).select("reporting_month"))

    if last is None or months_now != months_before:
        state = _bridge_counts(_moves(upto, spine))
    else:
        known = new.where(F.col("customer_id").isNotNull())
        buckets = [r[0] for r in known.select("bucket").distinct().collect()]
        touched = broadcast_if_small(known.select("customer_id").distinct())
        in_buckets = F.col("bucket").isin(buckets)
        now = _bridge_counts(_moves(upto.where(in_buckets).join(touched, "customer_id", "left_semi"), spine))
        was = _bridge_counts(_moves(before.where(in_buckets).join(touched, "customer_id", "left_semi"), spine))
        prev = states.where(F.col("batch") == last).drop("batch")
        measures = BRIDGE_MEASURES + ["movement_rows"]
        change = now.select("reporting_month", *measures).unionByName(
            was.select("reporting_month", *[(-F.col(m)).alias(m) for m in measures]))
        state = (prev.unionByName(change).groupBy("reporting_month")
                 .agg(*[F.sum(m).alias(m) for m in measures]))
    _write_batch(state, state_path, batch)
    return current_bridge(spark, state_dir)


def current_bridge(spark: SparkSession, state_dir: str) -> DataFrame:
    """The monthly bridge of the latest stored state (months with at least one movement row)."""
    states = _read(spark, f"{state_dir}/bridge_state", STATE_DDL)
    last = states.agg(F.max("batch")).first()[0]
    latest = states.where(F.col("batch") == F.lit(last)).where(F.col("movement_rows") > 0)
    return latest.select("reporting_month", *[from_cents(m).alias(m) for m in BRIDGE_MEASURES])

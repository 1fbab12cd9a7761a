"""MRR movements: month spine, customer-month MRR and the movement classification.

The movement model compares each customer's MRR with the previous month of the
*spine* (the observed schedule months plus the month after the latest) and
classifies the change:

=========  ==============  =====================================
prev       cur             movement
=========  ==============  =====================================
0          > 0             new = cur
> 0        > prev          expansion = cur - prev
> 0        0 < cur < prev  contraction = cur - prev (negative)
> 0        0               lost = -prev (negative)
otherwise                  none
=========  ==============  =====================================

Rows where neither prev nor cur is positive are not emitted.

The straightforward plan crosses every customer with every spine month and
then throws away idle rows. Here the same rows come from active months only:
the schedule is first summed to one row per customer and month (a partial
aggregate, so a customer with a huge share of the rows is combined on each
partition before the shuffle), the spine is broadcast after a size check, and a
single window per customer finds the previous spine month and emits one closing
row after each active stretch. Cost follows active customer-months, not
customers x months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.money import cents, from_cents
from mrrkit.operators.revenue import SCHEDULE_CTES, over_months
from mrrkit.operators.sizing import broadcast_spine
from mrrkit.operators.sqlparts import with_ctes

MOVEMENT_COLUMNS = ["customer_id", "reporting_month", "country", "last_plan_name", "start_of_period", "new_mrr",
                    "expansion_mrr", "contraction_mrr", "lost_mrr", "end_of_period"]

UNKNOWN = "Unknown"


def month_spine(schedule: DataFrame) -> DataFrame:
    """Reporting months: every month present in the schedule plus the month after the latest.

    Any frame with the schedule's ``reporting_month`` values will do, such as
    the customer-month aggregate.

    ``month_index`` is the 0-based position; ``is_calendar_gap`` marks a month
    whose predecessor in the spine is not the calendar month before. The spine
    has one row per month of the data's calendar span, so the final ordering
    window runs on a handful of rows.
    """
    observed = schedule.select("reporting_month").where(F.col("reporting_month").isNotNull()).distinct()
    following = observed.agg(F.add_months(F.max("reporting_month"), 1).alias("reporting_month"))
    months = observed.unionByName(following).where(F.col("reporting_month").isNotNull())
    w = Window.orderBy("reporting_month")
    previous = F.lag("reporting_month").over(w)
    return months.select(
        "reporting_month",
        (F.row_number().over(w) - 1).cast("long").alias("month_index"),
        F.coalesce(previous != F.add_months("reporting_month", -1), F.lit(False)).alias("is_calendar_gap"),
    )


def spine_from_sources(orders: DataFrame, subscriptions: DataFrame, term_months: int = 12) -> DataFrame:
    """The month spine computed without building the schedule.

    The schedule's months are the start months of subscriptions that have at
    least one staged order, plus the following ``term_months - 1`` months.
    Reducing the orders to their distinct subscription ids first (a partial
    aggregate) means the fact table is neither joined nor expanded just to
    find the reporting months.
    """
    paid = orders.where(F.col("subscription_id").isNotNull()).select("subscription_id").distinct()
    starts = (subscriptions.where(F.col("start_date").isNotNull())
              .select("subscription_id", F.trunc("start_date", "month").alias("start_month"))
              .join(paid, "subscription_id", "left_semi").select("start_month").distinct())
    offsets = starts.select("start_month", F.explode(F.sequence(F.lit(0), F.lit(term_months - 1))).alias("n"))
    months = offsets.select(F.add_months("start_month", F.col("n")).alias("reporting_month"))
    return month_spine(months)


def customer_month_mrr(schedule: DataFrame) -> DataFrame:
    """Total MRR per customer and month, summing overlapping subscriptions.

    ``mrr`` counts null instalments as 0; ``active_orders`` counts schedule rows,
    repeats included; ``active_subscriptions`` counts distinct subscriptions.
    The schedule may come with the orders of a subscription summed, as ``paid_orders``.
    """
    s = schedule.where(F.col("customer_id").isNotNull())
    orders = F.sum("paid_orders") if "paid_orders" in schedule.columns else F.count(F.lit(1))
    return (s.groupBy("customer_id", "reporting_month")
             .agg(F.sum(F.coalesce(cents("monthly_mrr"), F.lit(0))).alias("_mrr_cents"),
                  orders.alias("active_orders"),
                  F.countDistinct("subscription_id").alias("active_subscriptions"))
             .select("customer_id", "reporting_month", from_cents("_mrr_cents").alias("mrr"),
                     "active_orders", "active_subscriptions"))


def by_month(customer_months: DataFrame, value: str, name: str) -> DataFrame:
    """One row per customer with ``name``, a map from each of their reporting months to ``value``.

    ``customer_months`` has one row per customer and month. Joined by customer alone, the map gives any month's value
    where a join by customer and month would shuffle every month of every customer.
    """
    entry = F.struct("reporting_month", value)
    return customer_months.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(entry)).alias(name))


def customer_month_cents(schedule: DataFrame) -> DataFrame:
    """One row per customer and month with MRR in cents and the month's greatest labels.

    Rows without a customer form their own group: they take part in the
    spine (their months are reporting months) but in no customer's movements.
    Building the spine from this aggregate lets one shuffle of the schedule
    serve both the spine and the movements.
    """
    return schedule.groupBy("customer_id", "reporting_month").agg(
        F.sum(F.coalesce(cents("monthly_mrr"), F.lit(0))).alias("cur"),
        F.max("country").alias("_country"),
        F.max("plan_name").alias("_plan"),
    )


def _spine_steps(spine: DataFrame) -> DataFrame:
    """Spine months with their index and the spine months before and after, broadcast when small."""
    w = Window.orderBy("month_index")
    steps = spine.select("reporting_month", "month_index", F.lag("reporting_month").over(w).alias("_previous_month"),
                         F.lead("reporting_month").over(w).alias("_next_month"))
    return broadcast_spine(steps)


def _classify(prev: Column, cur: Column) -> list[Column]:
    """The four movement amounts (in cents) for a previous and current MRR."""
    zero = F.lit(0).cast("long")
    return [
        F.when((prev == 0) & (cur > 0), cur).otherwise(zero).alias("new_c"),
        F.when((cur > prev) & (prev > 0), cur - prev).otherwise(zero).alias("expansion_c"),
        F.when((cur < prev) & (cur > 0), cur - prev).otherwise(zero).alias("contraction_c"),
        F.when((prev > 0) & (cur == 0), -prev).otherwise(zero).alias("lost_c"),
    ]


def _finish(rows: DataFrame) -> DataFrame:
    """From (customer, month, labels, prev, cur) in cents to the public movement columns."""
    kept = rows.where((F.col("prev") > 0) | (F.col("cur") > 0))
    classified = kept.select("customer_id", "reporting_month", "country", "last_plan_name", "prev", "cur",
                             *_classify(F.col("prev"), F.col("cur")))
    return classified.select(
        "customer_id", "reporting_month",
        F.coalesce("country", F.lit(UNKNOWN)).alias("country"),
        F.coalesce("last_plan_name", F.lit(UNKNOWN)).alias("last_plan_name"),
        from_cents("prev").alias("start_of_period"),
        from_cents("new_c").alias("new_mrr"),
        from_cents("expansion_c").alias("expansion_mrr"),
        from_cents("contraction_c").alias("contraction_mrr"),
        from_cents("lost_c").alias("lost_mrr"),
        from_cents("cur").alias("end_of_period"),
    )


def mrr_movements(schedule: DataFrame, spine: DataFrame | None = None,
                  customer_months: DataFrame | None = None, grain: str = "customer") -> DataFrame:
    """Month-over-month movements per customer (one row per customer and active spine month).

    ``country`` and ``last_plan_name`` are the greatest values over all of the
    customer's schedule rows, so lost rows keep their labels; the plan label is
    therefore not necessarily the latest plan. ``grain="row"`` compares
    schedule rows without summing overlaps first (:func:`mrr_movements_row_grain`).
    """
    if grain == "row":
        return mrr_movements_row_grain(schedule, spine)
    if grain != "customer":
        raise ValueError("grain must be 'customer' or 'row'")
    cm_all = customer_month_cents(schedule) if customer_months is None else customer_months
    spine = month_spine(cm_all) if spine is None else spine
    cm = cm_all.where(F.col("customer_id").isNotNull()).join(_spine_steps(spine), "reporting_month")
    by_customer = Window.partitionBy("customer_id")
    ordered = by_customer.orderBy("month_index")
    idx = F.col("month_index")
    prev_idx = F.lag("month_index").over(ordered)
    next_idx = F.lead("month_index").over(ordered)
    steps = cm.select(
        "customer_id", "reporting_month", "_next_month", "cur",
        F.max("_country").over(by_customer).alias("country"),
        F.max("_plan").over(by_customer).alias("last_plan_name"),
        F.when(prev_idx == idx - 1, F.lag("cur").over(ordered)).otherwise(F.lit(0).cast("long")).alias("prev"),
        (next_idx.isNull() | (next_idx > idx + 1)).alias("_closes"),
    )
    this_month = F.struct(F.col("reporting_month").alias("m"), F.col("prev").alias("p"), F.col("cur").alias("c"))
    closing = F.struct(F.col("_next_month").alias("m"), F.col("cur").alias("p"), F.lit(0).cast("long").alias("c"))
    emitted = steps.select(
        "customer_id", "country", "last_plan_name",
        F.explode(F.when(F.col("_closes") & F.col("_next_month").isNotNull(), F.array(this_month, closing))
                  .otherwise(F.array(this_month))).alias("r"))
    return _finish(emitted.select("customer_id", "country", "last_plan_name",
                                  F.col("r.m").alias("reporting_month"), F.col("r.p").alias("prev"),
                                  F.col("r.c").alias("cur")))


def mrr_movements_row_grain(schedule: DataFrame, spine: DataFrame | None = None, term_months: int | None = None) -> DataFrame:
    """The movement model applied to schedule rows without summing a customer's overlapping orders first.

    Two orders of one customer in the same month give two rows that are
    compared with each other; ties within a month are ordered by subscription
    start month, order id, amount, country and plan. A customer whose
    subscriptions never overlap gets the same rows as :func:`mrr_movements`.

    Every order has ``term_months`` rows (read from the schedule if not given) of one amount, and a customer's orders
    follow each other in the same way in every month. So orders are shuffled and sorted once, not once for each month:
    a list of the customer's start months, with the last amount of each, tells what stands before and after a row.
    With ``spine`` and ``term_months`` given, the schedule need only have the first month of every order.
    """
    spine = month_spine(schedule) if spine is None else spine
    if term_months is None:
        term_months = (schedule.agg(F.max("subscription_month_number")).first()[0] or 0) + 1
    orders = schedule.where(F.col("customer_id").isNotNull() & (F.col("subscription_month_number") == 0)).select(
        "customer_id", "subscription_start_month", "order_id", "country", "plan_name",
        F.coalesce(cents("monthly_mrr"), F.lit(0)).alias("cur"))
    # Sorted by start month, so that no task has to sort all orders of a customer.
    in_start = Window.partitionBy("customer_id", "subscription_start_month").orderBy("order_id", "cur", "country", "plan_name")
    placed = orders.select("customer_id", "subscription_start_month", "country", "plan_name", "cur",
                           F.lag("cur").over(in_start).alias("_before"), F.lead("cur").over(in_start).isNull().alias("_last"))
    customers = placed.groupBy("customer_id").agg(
        F.collect_list(F.when(F.col("_last"), F.struct(F.col("subscription_start_month").alias("start"), "cur"))).alias("_starts"),
        F.max("country").alias("country"), F.max("plan_name").alias("last_plan_name"))
    rows = over_months(placed.drop("country", "plan_name").join(customers, "customer_id"), term_months).join(
        _spine_steps(spine), "reporting_month")
    start, month, next_month = F.col("subscription_start_month"), F.col("reporting_month"), F.col("_next_month")

    def last_amount(in_month: Column, before: Column | None = None) -> Column:
        """The amount of the customer's last row in a month, or of the last one whose order started ``before``."""
        def runs(s: Column) -> Column:
            begun = s["start"] <= in_month if before is None else s["start"] < before
            return begun & (F.add_months(s["start"], term_months - 1) >= in_month)
        return F.array_max(F.filter("_starts", runs))["cur"]

    followed = F.exists("_starts", lambda s: (s["start"] > start) & (s["start"] <= next_month))
    steps = rows.select(
        "customer_id", "country", "last_plan_name", "reporting_month", "_next_month", "cur",
        F.coalesce("_before", last_amount(month, start), last_amount(F.col("_previous_month")), F.lit(0)).alias("prev"),
        (F.col("_last") & (F.add_months(start, term_months - 1) < next_month) & ~followed).alias("_closes"))
    this_row = F.struct(F.col("reporting_month").alias("m"), F.col("prev").alias("p"), F.col("cur").alias("c"))
    closing = F.struct(F.col("_next_month").alias("m"), F.col("cur").alias("p"), F.lit(0).cast("long").alias("c"))
    emitted = steps.select(
        "customer_id", "country", "last_plan_name",
        F.explode(F.when(F.col("_closes"), F.array(this_row, closing)).otherwise(F.array(this_row))).alias("r"))
    return _finish(emitted.select("customer_id", "country", "last_plan_name",
                                  F.col("r.m").alias("reporting_month"), F.col("r.p").alias("prev"),
                                  F.col("r.c").alias("cur")))


# Reference SQL, written in the dense form (every customer x every spine month) so
# that it checks the sparse plan above.
MONTH_SPINE_CTE = """
spine_months AS (
  SELECT DISTINCT reporting_month FROM revenue_schedule
  UNION
  SELECT CAST(max(reporting_month) + INTERVAL 1 MONTH AS DATE) FROM revenue_schedule),
month_spine AS (
  SELECT reporting_month,
         CAST(row_number() OVER (ORDER BY reporting_month) - 1 AS BIGINT) AS month_index,
         COALESCE(lag(reporting_month) OVER (ORDER BY reporting_month)
                  <> CAST(reporting_month - INTERVAL 1 MONTH AS DATE), false) AS is_calendar_gap
  FROM spine_months WHERE reporting_month IS NOT NULL)
"""

CUSTOMER_MONTH_MRR_CTE = """
customer_month_mrr AS (
  SELECT customer_id, reporting_month,
         CAST(sum(COALESCE(round(monthly_mrr * 100), 0)) AS BIGINT) / 100.0 AS mrr,
         count(*) AS active_orders, count(DISTINCT subscription_id) AS active_subscriptions
  FROM revenue_schedule WHERE customer_id IS NOT NULL
  GROUP BY customer_id, reporting_month)
"""

MRR_MOVEMENTS_CTE = """
mm_labels AS (
  SELECT customer_id, max(country) AS country, max(plan_name) AS plan_name
  FROM revenue_schedule WHERE customer_id IS NOT NULL GROUP BY customer_id),
mm_cur AS (
  SELECT customer_id, reporting_month, sum(COALESCE(round(monthly_mrr * 100), 0)) AS cur
  FROM revenue_schedule WHERE customer_id IS NOT NULL GROUP BY customer_id, reporting_month),
mm_dense AS (
  SELECT c.customer_id, m.reporting_month, COALESCE(x.cur, 0) AS cur
  FROM mm_labels c CROSS JOIN month_spine m
  LEFT JOIN mm_cur x ON x.customer_id = c.customer_id AND x.reporting_month = m.reporting_month),
mm_lag AS (
  SELECT *, COALESCE(lag(cur) OVER (PARTITION BY customer_id ORDER BY reporting_month), 0) AS prev FROM mm_dense),
mrr_movements AS (
  SELECT l.customer_id, l.reporting_month,
         COALESCE(b.country, 'Unknown') AS country, COALESCE(b.plan_name, 'Unknown') AS last_plan_name,
         prev / 100 AS start_of_period,
         CASE WHEN prev = 0 AND cur > 0 THEN cur ELSE 0 END / 100 AS new_mrr,
         CASE WHEN cur > prev AND prev > 0 THEN cur - prev ELSE 0 END / 100 AS expansion_mrr,
         CASE WHEN cur < prev AND cur > 0 THEN cur - prev ELSE 0 END / 100 AS contraction_mrr,
         CASE WHEN prev > 0 AND cur = 0 THEN -prev ELSE 0 END / 100 AS lost_mrr,
         cur / 100 AS end_of_period
  FROM mm_lag l JOIN mm_labels b ON l.customer_id = b.customer_id
  WHERE prev > 0 OR cur > 0)
"""

MRR_MOVEMENTS_ROW_GRAIN_CTE = """
rg_rows AS (
  SELECT c.customer_id, m.reporting_month, d.subscription_start_month, d.order_id, d.country AS row_country,
         d.plan_name AS row_plan, COALESCE(round(d.monthly_mrr * 100), 0) AS cur
  FROM mm_labels c CROSS JOIN month_spine m
  LEFT JOIN revenue_schedule d ON d.customer_id = c.customer_id AND d.reporting_month = m.reporting_month),
rg_lag AS (
  SELECT *, COALESCE(lag(cur) OVER (PARTITION BY customer_id ORDER BY reporting_month, subscription_start_month,
                                    order_id, cur, row_country, row_plan), 0) AS prev
  FROM rg_rows),
mrr_movements_row_grain AS (
  SELECT l.customer_id, l.reporting_month,
         COALESCE(b.country, 'Unknown') AS country, COALESCE(b.plan_name, 'Unknown') AS last_plan_name,
         prev / 100 AS start_of_period,
         CASE WHEN prev = 0 AND cur > 0 THEN cur ELSE 0 END / 100 AS new_mrr,
         CASE WHEN cur > prev AND prev > 0 THEN cur - prev ELSE 0 END / 100 AS expansion_mrr,
         CASE WHEN cur < prev AND cur > 0 THEN cur - prev ELSE 0 END / 100 AS contraction_mrr,
         CASE WHEN prev > 0 AND cur = 0 THEN -prev ELSE 0 END / 100 AS lost_mrr,
         cur / 100 AS end_of_period
  FROM rg_lag l JOIN mm_labels b ON l.customer_id = b.customer_id
  WHERE prev > 0 OR cur > 0)
"""

MOVEMENT_CTES = ",".join([SCHEDULE_CTES, MONTH_SPINE_CTE, CUSTOMER_MONTH_MRR_CTE, MRR_MOVEMENTS_CTE])

MONTH_SPINE_SQL = with_ctes(SCHEDULE_CTES, MONTH_SPINE_CTE, select="SELECT * FROM month_spine")
CUSTOMER_MONTH_MRR_SQL = with_ctes(SCHEDULE_CTES, CUSTOMER_MONTH_MRR_CTE, select="SELECT * FROM customer_month_mrr")
MRR_MOVEMENTS_SQL = with_ctes(MOVEMENT_CTES, select="SELECT * FROM mrr_movements")
MRR_MOVEMENTS_ROW_GRAIN_SQL = with_ctes(MOVEMENT_CTES, MRR_MOVEMENTS_ROW_GRAIN_CTE,
                                        select="SELECT * FROM mrr_movements_row_grain")

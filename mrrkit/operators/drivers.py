"""Why MRR moved: the subscriptions behind each customer's movement, and seats against revenue per seat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.money import cents, from_cents, round2
from mrrkit.operators.movements import MOVEMENT_CTES, by_month
from mrrkit.operators.sizing import broadcast_spine
from mrrkit.operators.sqlparts import with_ctes

MOVEMENT_NAMES = {"new_mrr": "new", "expansion_mrr": "expansion", "contraction_mrr": "contraction", "lost_mrr": "lost"}


def _subscription_months(schedule: DataFrame) -> DataFrame:
    """MRR in cents per customer, subscription and month, whatever number of orders pays for the subscription."""
    return (schedule.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "subscription_id", "reporting_month")
            .agg(F.sum(F.coalesce(cents("monthly_mrr"), F.lit(0))).alias("mrr"), F.max("plan_name").alias("plan_name"),
                 F.max("number_of_licenses").alias("number_of_licenses")))


def _spine_steps(spine: DataFrame) -> DataFrame:
    following = F.lead("reporting_month").over(Window.orderBy("month_index"))
    return broadcast_spine(spine.select("reporting_month", "month_index", following.alias("next_month")))


def _just_before(value: str, order: Window) -> Column:
    """``value`` of the row before, if that is the month before in the spine, else null."""
    return F.when(F.lag("month_index").over(order) == F.col("month_index") - 1, F.lag(value).over(order))


def movement_drilldown(movements: DataFrame, schedule: DataFrame, spine: DataFrame) -> DataFrame:
    """The subscriptions whose MRR differs from the month before, for each row of the customer movements.

    Only months in which a subscription starts, changes or has run out give rows: the window over one subscription
    holds its own months, at most one row each, and the movements are joined to changes alone.
    """
    months = _subscription_months(schedule).join(_spine_steps(spine), "reporting_month")
    order = Window.partitionBy("customer_id", "subscription_id").orderBy("month_index")
    upcoming = F.lead("month_index").over(order)
    zero = F.lit(0).cast("long")
    steps = months.select(
        "customer_id", "subscription_id", "reporting_month", "next_month", "mrr", "plan_name", "number_of_licenses",
        F.coalesce(_just_before("mrr", order), zero).alias("before"),
        (F.col("next_month").isNotNull() & (upcoming.isNull() | (upcoming > F.col("month_index") + 1))).alias("ends"))
    begun = F.struct(F.col("reporting_month").alias("month"), F.col("before"), F.col("mrr").alias("after"))
    ended = F.struct(F.col("next_month").alias("month"), F.col("mrr").alias("before"), zero.alias("after"))
    changes = (steps.select("customer_id", "subscription_id", "plan_name", "number_of_licenses",
                            F.explode(F.when(F.col("ends"), F.array(begun, ended)).otherwise(F.array(begun))).alias("x"))
               .where("x.before <> x.after")
               .select("*", F.col("x.month").alias("reporting_month")))
    name = F.coalesce(*[F.when(F.col(column) != 0, F.lit(name)) for column, name in MOVEMENT_NAMES.items()], F.lit("none"))
    named = by_month(movements.select("customer_id", "reporting_month", name.alias("movement")), "movement", "named")
    moved = changes.join(named, "customer_id").withColumn("movement", F.try_element_at("named", "reporting_month"))
    return moved.where("movement is not null").select(
        "customer_id", "reporting_month", "subscription_id", "movement", "plan_name", "number_of_licenses",
        from_cents("x.before").alias("before_mrr"), from_cents("x.after").alias("after_mrr"),
        from_cents(F.col("x.after") - F.col("x.before")).alias("change"))


def expansion_drivers(schedule: DataFrame, spine: DataFrame) -> DataFrame:
    """Net expansion per month, split into seats added or dropped and revenue per seat.

    Customers with MRR in a month and the one before it count. A subscription's seats count once, however many orders
    pay for it. The change of customers without seats in one of the months stands in ``other_effect``.
    """
    customers = (_subscription_months(schedule).groupBy("customer_id", "reporting_month")
                 .agg(F.sum("mrr").alias("mrr"), F.sum(F.coalesce("number_of_licenses", F.lit(0))).alias("seats"))
                 .join(broadcast_spine(spine.select("reporting_month", "month_index")), "reporting_month"))
    order = Window.partitionBy("customer_id").orderBy("month_index")
    both = customers.select("reporting_month", "mrr", "seats", _just_before("mrr", order).alias("mrr_before"),
                            _just_before("seats", order).alias("seats_before")).where("mrr > 0 and mrr_before > 0")
    seated = (F.col("seats") > 0) & (F.col("seats_before") > 0)
    change = F.col("mrr") - F.col("mrr_before")
    rate, rate_before = F.try_divide(from_cents("mrr"), "seats"), F.try_divide(from_cents("mrr_before"), "seats_before")

    def total(value: Column, where: Column) -> Column:
        # Six places first, so that the order of summing doesn't decide how half a cent is rounded.
        return round2(F.round(F.sum(F.when(where, value).otherwise(F.lit(0.0))), 6))

    return both.groupBy("reporting_month").agg(
        F.count_if(change != 0).alias("changed_customers"), from_cents(F.sum(change)).alias("net_expansion"),
        total((F.col("seats") - F.col("seats_before")) * rate_before, seated).alias("seat_effect"),
        total((rate - rate_before) * F.col("seats"), seated).alias("rate_effect"),
        from_cents(F.sum(F.when(~seated, change).otherwise(F.lit(0)))).alias("other_effect"))


# Reference SQL over every subscription and every month of the spine.
MOVEMENT_DRILLDOWN_SQL = with_ctes(MOVEMENT_CTES, """
paid AS (
  SELECT customer_id, subscription_id, reporting_month, sum(COALESCE(round(monthly_mrr * 100), 0)) AS mrr
  FROM revenue_schedule WHERE customer_id IS NOT NULL GROUP BY ALL),
subs AS (
  SELECT customer_id, subscription_id, max(plan_name) AS plan_name, max(number_of_licenses) AS number_of_licenses
  FROM revenue_schedule WHERE customer_id IS NOT NULL GROUP BY ALL),
dense AS (
  SELECT s.*, m.reporting_month, COALESCE(p.mrr, 0) AS after_c,
         COALESCE(lag(COALESCE(p.mrr, 0)) OVER (PARTITION BY s.customer_id, s.subscription_id ORDER BY m.reporting_month), 0) AS before_c
  FROM subs s CROSS JOIN month_spine m LEFT JOIN paid p
    ON p.customer_id = s.customer_id AND p.subscription_id = s.subscription_id AND p.reporting_month = m.reporting_month)
""", select="""
SELECT d.customer_id, d.reporting_month, d.subscription_id,
       CASE WHEN new_mrr <> 0 THEN 'new' WHEN expansion_mrr <> 0 THEN 'expansion' WHEN contraction_mrr <> 0 THEN 'contraction'
            WHEN lost_mrr <> 0 THEN 'lost' ELSE 'none' END AS movement,
       d.plan_name, d.number_of_licenses, before_c / 100 AS before_mrr, after_c / 100 AS after_mrr,
       (after_c - before_c) / 100 AS change
FROM dense d JOIN mrr_movements v ON v.customer_id = d.customer_id AND v.reporting_month = d.reporting_month
WHERE before_c <> after_c
""")

EXPANSION_DRIVERS_SQL = with_ctes(MOVEMENT_CTES, """
seats AS (
  SELECT customer_id, reporting_month, sum(COALESCE(n, 0)) AS seats
  FROM (SELECT customer_id, reporting_month, subscription_id, max(number_of_licenses) AS n
        FROM revenue_schedule WHERE customer_id IS NOT NULL GROUP BY ALL) GROUP BY ALL),
months AS (
  SELECT c.customer_id, m.month_index, c.reporting_month, c.mrr, s.seats
  FROM customer_month_mrr c JOIN month_spine m USING (reporting_month) JOIN seats s USING (customer_id, reporting_month)),
both_months AS (
  SELECT b.reporting_month, b.mrr, a.mrr AS mrr_before, b.seats, a.seats AS seats_before, b.seats > 0 AND a.seats > 0 AS seated
  FROM months a JOIN months b ON a.customer_id = b.customer_id AND b.month_index = a.month_index + 1
  WHERE a.mrr > 0 AND b.mrr > 0)
""", select="""
SELECT reporting_month, count(*) FILTER (mrr <> mrr_before) AS changed_customers,
       round(sum(mrr - mrr_before) * 100) / 100 AS net_expansion,
       round(round(sum(CASE WHEN seated THEN (seats - seats_before) * (mrr_before / seats_before) ELSE 0 END), 6) * 100) / 100 AS seat_effect,
       round(round(sum(CASE WHEN seated THEN (mrr / seats - mrr_before / seats_before) * seats ELSE 0 END), 6) * 100) / 100 AS rate_effect,
       round(sum(CASE WHEN seated THEN 0 ELSE mrr - mrr_before END) * 100) / 100 AS other_effect
FROM both_months GROUP BY reporting_month
""")

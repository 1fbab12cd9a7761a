"""How long customers stay: survival by months of life, with contracts that may still be renewed counted as open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.dates import months_between_whole
from mrrkit.operators.cohorts import CUSTOMER_COHORTS_CTE, UNKNOWN
from mrrkit.operators.movements import CUSTOMER_MONTH_MRR_CTE
from mrrkit.operators.revenue import SCHEDULE_CTES
from mrrkit.operators.sqlparts import with_ctes


def first_runs(customer_month: DataFrame) -> DataFrame:
    """(customer_id, months, next_month): each customer's unbroken months with revenue from the first one on.

    ``next_month`` is the month after them. Later returns don't count.
    """
    life = Window.partitionBy("customer_id").orderBy("reporting_month")
    paid = (customer_month.where("mrr > 0")
            .withColumn("first_month", F.min("reporting_month").over(life)).withColumn("nth", F.row_number().over(life)))
    unbroken = paid.where(months_between_whole("reporting_month", "first_month") == F.col("nth") - 1)
    return unbroken.groupBy("customer_id").agg(F.count(F.lit(1)).alias("months"),
                                               F.add_months(F.max("reporting_month"), 1).alias("next_month"))


def customer_survival(customer_month: DataFrame, cohorts: DataFrame, schedule: DataFrame) -> DataFrame:
    """Customers at risk, lost and open after each month of life, and the share that survives it, per first plan.

    A customer is lost if the month after the first run isn't later than the latest contract start in ``schedule``;
    otherwise the renewal may still come, and the customer leaves the count without being lost (Kaplan-Meier).
    """
    latest = (schedule.where("customer_id is not null").agg(F.max("subscription_start_month").alias("latest_start")))
    plans = cohorts.select("customer_id", F.coalesce("first_plan_name", F.lit(UNKNOWN)).alias("plan_name"))
    ended = (first_runs(customer_month).join(plans, "customer_id")
             .groupBy("plan_name", "months", "next_month").agg(F.count(F.lit(1)).alias("n"))
             .crossJoin(F.broadcast(latest))  # one row
             .groupBy("plan_name", "months")
             .agg(F.sum(F.when(F.col("next_month") <= F.col("latest_start"), F.col("n")).otherwise(0)).alias("lost_customers"),
                  F.sum("n").alias("ended")))
    # From here on there is one row per plan and month of life.
    ages = ended.groupBy("plan_name").agg(F.explode(F.sequence(F.lit(1).cast("long"), F.max("months"))).alias("months"))
    rows = ages.join(ended, ["plan_name", "months"], "left").fillna(0, ["lost_customers", "ended"])
    life = Window.partitionBy("plan_name").orderBy("months")
    rows = rows.withColumn("at_risk", F.sum("ended").over(life.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    survived = F.product(1 - F.col("lost_customers") / F.col("at_risk")).over(life)
    return rows.select("plan_name", "months", "at_risk", "lost_customers",
                       (F.col("ended") - F.col("lost_customers")).alias("open_customers"),
                       (survived * 100).alias("survival_percentage"))


CUSTOMER_SURVIVAL_SQL = with_ctes(SCHEDULE_CTES, CUSTOMER_MONTH_MRR_CTE, CUSTOMER_COHORTS_CTE, """
paid AS (SELECT customer_id, reporting_month FROM customer_month_mrr WHERE mrr > 0),
ends AS (
  SELECT customer_id, min(reporting_month) AS last_month FROM paid p
  WHERE NOT EXISTS (SELECT 1 FROM paid q WHERE q.customer_id = p.customer_id
                    AND q.reporting_month = CAST(p.reporting_month + INTERVAL 1 MONTH AS DATE))
  GROUP BY 1),
lives AS (
  SELECT COALESCE(c.first_plan_name, 'Unknown') AS plan_name,
         date_diff('month', (SELECT min(reporting_month) FROM paid p WHERE p.customer_id = e.customer_id), last_month) + 1 AS months,
         last_month + INTERVAL 1 MONTH
           <= (SELECT max(subscription_start_month) FROM revenue_schedule WHERE customer_id IS NOT NULL) AS lost
  FROM ends e JOIN customer_cohorts c USING (customer_id)),
ages AS (SELECT plan_name, unnest(range(1, max(months) + 1)) AS months FROM lives GROUP BY 1),
risk AS (
  SELECT a.plan_name, a.months, count(*) AS at_risk, count(*) FILTER (WHERE l.months = a.months AND lost) AS lost_customers,
         count(*) FILTER (WHERE l.months = a.months AND NOT lost) AS open_customers
  FROM ages a JOIN lives l ON l.plan_name = a.plan_name AND l.months >= a.months GROUP BY 1, 2)
""", select="""
SELECT *, 100 * product(1 - lost_customers / at_risk) OVER (PARTITION BY plan_name ORDER BY months) AS survival_percentage
FROM risk
""")

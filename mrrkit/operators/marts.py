"""Movement marts: the monthly bridge and the customer bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.money import cents, from_cents
from mrrkit.operators.movements import MOVEMENT_CTES
from mrrkit.operators.sqlparts import with_ctes

BRIDGE_MEASURES = ["start_of_period_mrr", "new_mrr", "expansion_mrr", "contraction_mrr", "lost_mrr",
                   "end_of_period_mrr"]
_MOVEMENT_MEASURES = ["start_of_period", "new_mrr", "expansion_mrr", "contraction_mrr", "lost_mrr", "end_of_period"]


def monthly_bridge(movements: DataFrame) -> DataFrame:
    """Six bridge measures per month (opening, new, expansion, contraction, lost, closing), summed over customers."""
    sums = [F.sum(cents(src)).alias(dst) for src, dst in zip(_MOVEMENT_MEASURES, BRIDGE_MEASURES)]
    grouped = movements.groupBy("reporting_month").agg(*sums)
    return grouped.select("reporting_month", *[from_cents(m).alias(m) for m in BRIDGE_MEASURES])


def customer_bridge(movements: DataFrame) -> DataFrame:
    """The bridge per customer and month with month, year, country and plan labels for slicing."""
    return movements.select(
        "customer_id", "reporting_month",
        F.date_format("reporting_month", "MM").alias("month"),
        F.date_format("reporting_month", "yyyy").alias("year"),
        "country",
        F.col("last_plan_name").alias("plan_name"),
        *[from_cents(cents(src)).alias(dst) for src, dst in zip(_MOVEMENT_MEASURES, BRIDGE_MEASURES)],
    )


MONTHLY_BRIDGE_CTE = """
monthly_bridge AS (
  SELECT reporting_month,
         round(sum(start_of_period) * 100) / 100 AS start_of_period_mrr,
         round(sum(new_mrr) * 100) / 100 AS new_mrr,
         round(sum(expansion_mrr) * 100) / 100 AS expansion_mrr,
         round(sum(contraction_mrr) * 100) / 100 AS contraction_mrr,
         round(sum(lost_mrr) * 100) / 100 AS lost_mrr,
         round(sum(end_of_period) * 100) / 100 AS end_of_period_mrr
  FROM mrr_movements GROUP BY reporting_month)
"""

CUSTOMER_BRIDGE_CTE = """
customer_bridge AS (
  SELECT customer_id, reporting_month, strftime(reporting_month, '%m') AS month,
         strftime(reporting_month, '%Y') AS year, country, last_plan_name AS plan_name,
         round(start_of_period * 100) / 100 AS start_of_period_mrr,
         round(new_mrr * 100) / 100 AS new_mrr,
         round(expansion_mrr * 100) / 100 AS expansion_mrr,
         round(contraction_mrr * 100) / 100 AS contraction_mrr,
         round(lost_mrr * 100) / 100 AS lost_mrr,
         round(end_of_period * 100) / 100 AS end_of_period_mrr
  FROM mrr_movements)
"""

BRIDGE_CTES = ",".join([MOVEMENT_CTES, MONTHLY_BRIDGE_CTE, CUSTOMER_BRIDGE_CTE])

MONTHLY_BRIDGE_SQL = with_ctes(BRIDGE_CTES, select="SELECT * FROM monthly_bridge")
CUSTOMER_BRIDGE_SQL = with_ctes(BRIDGE_CTES, select="SELECT * FROM customer_bridge")

"""Cohort retention: acquisition cohorts, segment retention and the cohort summary.

A customer's cohort is the first month in which the schedule has a row for
them (even if its amount is null); a row's age is the whole number of months
from that cohort month. Retention is retained MRR as a percentage of a baseline:
the segment's (or whole cohort's) MRR at its smallest age. Ages without rows
are absent rather than zero, and values above 100 % are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.dates import months_between_whole
from mrrkit.functions.money import cents, from_cents, ratio_percentage
from mrrkit.operators.revenue import SCHEDULE_CTES
from mrrkit.operators.sqlparts import with_ctes

SEGMENT_KEYS = ("country", "plan_name")
UNKNOWN = "Unknown"


def customer_cohorts(schedule: DataFrame) -> DataFrame:
    """Each customer's cohort month, the greatest plan in it and that month's MRR.

    The schedule is summed to one row per customer and month first (partial
    aggregation absorbs customers with very many rows); the earliest month is
    then picked per customer with a ``min`` over a struct led by the month.
    """
    s = schedule.where(F.col("customer_id").isNotNull())
    per_month = s.groupBy("customer_id", "reporting_month").agg(
        F.max("plan_name").alias("plan"), F.sum(cents("monthly_mrr")).alias("c"))
    first = per_month.groupBy("customer_id").agg(F.min(F.struct("reporting_month", "plan", "c")).alias("f"))
    return first.select("customer_id", F.col("f.reporting_month").alias("cohort_month"),
                        F.col("f.plan").alias("first_plan_name"), from_cents("f.c").alias("first_month_mrr"))


def segment_retention(schedule: DataFrame, by: tuple[str, ...] = SEGMENT_KEYS) -> DataFrame:
    """Retained MRR and retention percentage per cohort, age and segment.

    The baseline of a segment is its retained MRR at the smallest age present
    for that segment, so a plan first bought at age 12 starts there at 100 %.
    Null segment values form their own group. Amounts are summed as cents.
    """
    keys = list(by)
    s = schedule.where(F.col("customer_id").isNotNull())
    per_month = s.groupBy("customer_id", "reporting_month", *keys).agg(F.sum(cents("monthly_mrr")).alias("c"))
    with_cohort = per_month.withColumn(
        "cohort_month", F.min("reporting_month").over(Window.partitionBy("customer_id")))
    aged = with_cohort.withColumn("month_number", months_between_whole("reporting_month", "cohort_month"))
    grouped = aged.groupBy("cohort_month", "month_number", *keys).agg(F.sum("c").alias("c"))
    baseline = F.first("c").over(Window.partitionBy("cohort_month", *keys).orderBy("month_number"))
    retained = from_cents("c")
    return grouped.select(
        "cohort_month", "month_number", *keys,
        retained.alias("retained_mrr"),
        ratio_percentage(retained, from_cents(baseline)).alias("retention_percentage"),
    )


def cohort_retention(segments: DataFrame) -> DataFrame:
    """Sum segment retention per cohort and age and re-base on the whole cohort's earliest age.

    Sums are not rounded again; percentages are recomputed from the sums,
    never averaged from the segments' percentages.
    """
    grouped = segments.groupBy("cohort_month", "month_number").agg(F.sum(cents("retained_mrr")).alias("c"))
    baseline = F.first("c").over(Window.partitionBy("cohort_month").orderBy("month_number"))
    retained = from_cents("c")
    return grouped.select("cohort_month", "month_number", retained.alias("retained_mrr"),
                          ratio_percentage(retained, from_cents(baseline)).alias("retention_percentage"))


def cohort_report(segments: DataFrame) -> DataFrame:
    """Segment retention labelled for reporting: cohort label and year; a null country becomes 'Unknown'."""
    return segments.select(
        "cohort_month",
        F.date_format("cohort_month", "yyyy-MM").alias("cohort_label"),
        "month_number",
        F.year("cohort_month").cast("long").alias("cohort_year"),
        F.coalesce("country", F.lit(UNKNOWN)).alias("country"),
        "plan_name",
        from_cents(cents("retained_mrr")).alias("retained_mrr_eur"),
        from_cents(cents("retention_percentage")).alias("retention_percentage"),
    )


CUSTOMER_COHORTS_CTE = """
cc_month AS (
  SELECT customer_id, reporting_month, max(plan_name) AS plan, sum(monthly_mrr) AS mrr
  FROM revenue_schedule WHERE customer_id IS NOT NULL GROUP BY customer_id, reporting_month),
customer_cohorts AS (
  SELECT customer_id, reporting_month AS cohort_month, plan AS first_plan_name,
         round(mrr * 100) / 100 AS first_month_mrr
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY reporting_month) AS rn FROM cc_month)
  WHERE rn = 1)
"""

SEGMENT_RETENTION_CTE = """
sr_base AS (
  SELECT *, min(reporting_month) OVER (PARTITION BY customer_id) AS cohort_month
  FROM revenue_schedule WHERE customer_id IS NOT NULL),
sr_agg AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, reporting_month) AS BIGINT) AS month_number,
         country, plan_name, round(sum(monthly_mrr) * 100) / 100 AS retained_mrr
  FROM sr_base GROUP BY ALL),
segment_retention AS (
  SELECT cohort_month, month_number, country, plan_name, retained_mrr,
         CASE WHEN base <> 0 THEN round(retained_mrr / base * 100 * 100) / 100 END AS retention_percentage
  FROM (SELECT *, first_value(retained_mrr) OVER (PARTITION BY cohort_month, country, plan_name
                                                 ORDER BY month_number) AS base FROM sr_agg))
"""

COHORT_RETENTION_CTE = """
cr_agg AS (
  SELECT cohort_month, month_number, sum(retained_mrr) AS retained_mrr
  FROM segment_retention GROUP BY cohort_month, month_number),
cohort_retention AS (
  SELECT cohort_month, month_number, round(retained_mrr * 100) / 100 AS retained_mrr,
         CASE WHEN base <> 0 THEN round((round(retained_mrr * 100) / 100) / (round(base * 100) / 100) * 100 * 100) / 100
         END AS retention_percentage
  FROM (SELECT *, first_value(retained_mrr) OVER (PARTITION BY cohort_month ORDER BY month_number) AS base
        FROM cr_agg))
"""

COHORT_REPORT_CTE = """
cohort_report AS (
  SELECT cohort_month, strftime(cohort_month, '%Y-%m') AS cohort_label, month_number,
         CAST(year(cohort_month) AS BIGINT) AS cohort_year, COALESCE(country, 'Unknown') AS country, plan_name,
         round(retained_mrr * 100) / 100 AS retained_mrr_eur,
         round(retention_percentage * 100) / 100 AS retention_percentage
  FROM segment_retention)
"""

COHORT_CTES = ",".join([SCHEDULE_CTES, CUSTOMER_COHORTS_CTE, SEGMENT_RETENTION_CTE, COHORT_RETENTION_CTE,
                        COHORT_REPORT_CTE])

CUSTOMER_COHORTS_SQL = with_ctes(SCHEDULE_CTES, CUSTOMER_COHORTS_CTE, select="SELECT * FROM customer_cohorts")
SEGMENT_RETENTION_SQL = with_ctes(SCHEDULE_CTES, SEGMENT_RETENTION_CTE, select="SELECT * FROM segment_retention")
COHORT_RETENTION_SQL = with_ctes(SCHEDULE_CTES, SEGMENT_RETENTION_CTE, COHORT_RETENTION_CTE,
                                 select="SELECT * FROM cohort_retention")
COHORT_REPORT_SQL = with_ctes(SCHEDULE_CTES, SEGMENT_RETENTION_CTE, COHORT_REPORT_CTE,
                              select="SELECT * FROM cohort_report")

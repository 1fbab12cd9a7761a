"""Consistency checks between the products: bridge laws, cohort reconciliation, spine gaps.

The inputs here are small aggregates (one row per month or per cohort and
age), so the ordering windows over a whole bridge run on a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.money import cents, from_cents, ratio_percentage
from mrrkit.operators.cohorts import COHORT_RETENTION_CTE, SEGMENT_RETENTION_CTE
from mrrkit.operators.marts import BRIDGE_CTES
from mrrkit.operators.sqlparts import with_ctes


def bridge_invariants(bridge: DataFrame) -> DataFrame:
    """Per month: does it balance, and does it open where the previous month closed?"""
    w = Window.orderBy("reporting_month")
    flows = ["start_of_period_mrr", "new_mrr", "expansion_mrr", "contraction_mrr", "lost_mrr"]
    balance = cents("end_of_period_mrr") - sum((cents(c) for c in flows[1:]), cents(flows[0]))
    continuity = cents("start_of_period_mrr") - F.coalesce(F.lag(cents("end_of_period_mrr")).over(w), F.lit(0))
    x = bridge.select("reporting_month", balance.alias("b"), continuity.alias("c"))
    return x.select("reporting_month", from_cents("b").alias("balance_gap"), from_cents("c").alias("continuity_gap"),
                    (F.col("b") == 0).alias("balanced"), (F.col("c") == 0).alias("continuous"))


def bridge_closure_check(bridge: DataFrame) -> DataFrame:
    """One row: do all flows net to zero, and does the final month close at zero?"""
    flows = cents("new_mrr") + cents("expansion_mrr") + cents("contraction_mrr") + cents("lost_mrr")
    agg = bridge.agg(F.count(F.lit(1)).alias("months"), F.min("reporting_month").alias("first_month"),
                     F.max("reporting_month").alias("last_month"), F.sum(flows).alias("net"),
                     F.max_by(cents("end_of_period_mrr"), "reporting_month").alias("final"))
    return agg.select("months", "first_month", "last_month", from_cents("net").alias("net_flows"),
                      from_cents("final").alias("final_end_mrr"),
                      ((F.col("final") == 0) & (F.col("net") == 0)).alias("closes"))


def cohort_calendar_reconciliation(cohort_summary: DataFrame, bridge: DataFrame) -> DataFrame:
    """Cohort MRR summed by calendar month against the bridge's closing MRR of that month."""
    by_month = (cohort_summary
                .select(F.add_months("cohort_month", F.col("month_number").cast("int")).alias("calendar_month"),
                        cents("retained_mrr").alias("c"))
                .groupBy("calendar_month").agg(F.sum("c").alias("c")))
    b = bridge.select(F.col("reporting_month").alias("calendar_month"), cents("end_of_period_mrr").alias("e"))
    j = by_month.join(b, "calendar_month", "full")
    c = F.coalesce("c", F.lit(0))
    e = F.coalesce("e", F.lit(0))
    return j.select("calendar_month", from_cents(c).alias("cohort_mrr"), from_cents(e).alias("bridge_end_mrr"),
                    from_cents(c - e).alias("difference"), (c == e).alias("matches"))


def retention_percentage_check(cohort_summary: DataFrame) -> DataFrame:
    """Recompute each cohort row's retention from its age-0 MRR and flag rows that disagree."""
    w = Window.partitionBy("cohort_month")
    baseline = F.max(F.when(F.col("month_number") == 0, F.col("retained_mrr"))).over(w)
    x = cohort_summary.select("cohort_month", "month_number", "retention_percentage",
                              ratio_percentage("retained_mrr", baseline).alias("expected"))
    return x.withColumn("consistent", F.equal_null("expected", "retention_percentage"))


def spine_gap_losses(spine: DataFrame, customer_month: DataFrame) -> DataFrame:
    """Calendar months missing from the spine, with the MRR that ended in the month before each."""
    span = spine.agg(F.min("reporting_month").alias("lo"), F.max("reporting_month").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("missing_month"))
    missing = calendar.join(spine.select(F.col("reporting_month").alias("missing_month")), "missing_month",
                            "left_anti")
    before = (customer_month.where(F.col("mrr") > 0)
              .groupBy(F.add_months("reporting_month", 1).alias("missing_month"))
              .agg(F.countDistinct("customer_id").alias("n"), F.sum(cents("mrr")).alias("c")))
    j = missing.join(before, "missing_month", "left")
    return j.select("missing_month", F.coalesce("n", F.lit(0)).cast("long").alias("customers_ending_before"),
                    from_cents(F.coalesce("c", F.lit(0))).alias("mrr_ending_before"))


# Reference SQL for the checks above.

BRIDGE_INVARIANTS_SQL = with_ctes(BRIDGE_CTES, select="""
SELECT reporting_month, balance_gap, continuity_gap, balance_gap = 0 AS balanced, continuity_gap = 0 AS continuous
FROM (SELECT reporting_month,
             round((end_of_period_mrr - (start_of_period_mrr + new_mrr + expansion_mrr + contraction_mrr + lost_mrr))
                   * 100) / 100 AS balance_gap,
             round((start_of_period_mrr - COALESCE(lag(end_of_period_mrr) OVER (ORDER BY reporting_month), 0))
                   * 100) / 100 AS continuity_gap
      FROM monthly_bridge)
""")

BRIDGE_CLOSURE_CHECK_SQL = with_ctes(BRIDGE_CTES, select="""
SELECT count(*) AS months, min(reporting_month) AS first_month, max(reporting_month) AS last_month,
       round(sum(new_mrr + expansion_mrr + contraction_mrr + lost_mrr) * 100) / 100 AS net_flows,
       arg_max(end_of_period_mrr, reporting_month) AS final_end_mrr,
       arg_max(end_of_period_mrr, reporting_month) = 0
         AND round(sum(new_mrr + expansion_mrr + contraction_mrr + lost_mrr) * 100) = 0 AS closes
FROM monthly_bridge
""")

COHORT_CALENDAR_RECONCILIATION_SQL = with_ctes(BRIDGE_CTES, SEGMENT_RETENTION_CTE, COHORT_RETENTION_CTE, select="""
SELECT calendar_month, cohort_mrr, bridge_end_mrr, round((cohort_mrr - bridge_end_mrr) * 100) / 100 AS difference,
       round((cohort_mrr - bridge_end_mrr) * 100) = 0 AS matches
FROM (SELECT COALESCE(c.calendar_month, b.reporting_month) AS calendar_month,
             COALESCE(round(c.mrr * 100) / 100, 0) AS cohort_mrr, COALESCE(b.end_of_period_mrr, 0) AS bridge_end_mrr
      FROM (SELECT CAST(cohort_month + to_months(CAST(month_number AS INTEGER)) AS DATE) AS calendar_month,
                   sum(retained_mrr) AS mrr FROM cohort_retention GROUP BY 1) c
      FULL JOIN monthly_bridge b ON c.calendar_month = b.reporting_month)
""")

RETENTION_PERCENTAGE_CHECK_SQL = with_ctes(BRIDGE_CTES, SEGMENT_RETENTION_CTE, COHORT_RETENTION_CTE, select="""
SELECT cohort_month, month_number, retention_percentage, expected,
       (expected = retention_percentage) IS TRUE OR (expected IS NULL AND retention_percentage IS NULL) AS consistent
FROM (SELECT *, CASE WHEN base <> 0 THEN round(retained_mrr / base * 100 * 100) / 100 END AS expected
      FROM (SELECT *, max(CASE WHEN month_number = 0 THEN retained_mrr END) OVER (PARTITION BY cohort_month) AS base
            FROM cohort_retention))
""")

SPINE_GAP_LOSSES_SQL = with_ctes(BRIDGE_CTES, select="""
SELECT g.missing_month, CAST(COALESCE(x.n, 0) AS BIGINT) AS customers_ending_before,
       COALESCE(round(x.mrr * 100) / 100, 0.0) AS mrr_ending_before
FROM (SELECT CAST(m AS DATE) AS missing_month
      FROM (SELECT unnest(generate_series(min(reporting_month), max(reporting_month), INTERVAL 1 MONTH)) AS m
            FROM month_spine)
      WHERE CAST(m AS DATE) NOT IN (SELECT reporting_month FROM month_spine)) g
LEFT JOIN (SELECT CAST(reporting_month + INTERVAL 1 MONTH AS DATE) AS missing_month,
                  count(DISTINCT customer_id) AS n, sum(mrr) AS mrr
           FROM customer_month_mrr WHERE mrr > 0 GROUP BY 1) x ON x.missing_month = g.missing_month
""")

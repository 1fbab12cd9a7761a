"""Dashboard queries over the customer bridge and the cohort report.

Every report first applies the same slice (years, plans, countries) that a
dashboard filter would, then aggregates. Sums are taken over integer cents, so
totals are exact and do not depend on how Spark splits the partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.money import cents, from_cents, ratio_percentage, round2
from mrrkit.operators.marts import BRIDGE_CTES
from mrrkit.operators.cohorts import COHORT_CTES
from mrrkit.operators.sqlparts import with_ctes

FLOWS = ("new", "expansion", "contraction", "lost")
MAX_MATRIX_AGE = 35


def slice_report(bridge: DataFrame, years: list[str] | None = None, plans: list[str] | None = None,
                 countries: list[str] | None = None, year_column: str = "year") -> DataFrame:
    """Rows whose year, plan and country are each in the given lists; ``None`` means no filter.

    Matching is exact; an empty list selects nothing.
    """
    out = bridge
    for column, values in ((year_column, years), ("plan_name", plans), ("country", countries)):
        if values is not None:
            out = out.where(F.col(column).isin(list(values)) if values else F.lit(False))
    return out


def movement_kpis(bridge: DataFrame) -> DataFrame:
    """Headline totals of the four flows and the customers behind each.

    The bridge is summed to one row per customer first, with a mark for each flow; marks are then counted like any value.
    """
    flows = {"new": "new", "expansion": "expanding", "contraction": "contracting", "lost": "lost"}
    customers = bridge.groupBy("customer_id").agg(
        *[F.sum(cents(f"{flow}_mrr")).alias(flow) for flow in flows],
        *[F.max(F.col(f"{flow}_mrr") != 0).alias(f"{flow}_seen") for flow in flows])
    known = F.col("customer_id").isNotNull()
    return customers.agg(
        *[from_cents(F.coalesce(F.sum(flow), F.lit(0))).alias(f"total_{flow}") for flow in flows],
        *[F.count_if(known & F.col(f"{flow}_seen")).alias(f"{name}_customers") for flow, name in flows.items()])


def mrr_trend(bridge: DataFrame) -> DataFrame:
    """Closing MRR per month with its active customers, flagging the highest and lowest months.

    One bridge row per customer and month, so active customers are counted as rows.
    """
    monthly = bridge.groupBy("reporting_month").agg(
        F.sum(cents("end_of_period_mrr")).alias("c"),
        F.count_if(F.col("end_of_period_mrr") > 0).alias("active_customers"))
    everything = Window.partitionBy()
    return monthly.select(
        "reporting_month", from_cents("c").alias("end_mrr"), "active_customers",
        (F.col("c") == F.max("c").over(everything)).alias("is_peak"),
        (F.col("c") == F.min("c").over(everything)).alias("is_low"))


def mrr_by_segment(bridge: DataFrame, dim: str, as_of: str | None = None) -> DataFrame:
    """Closing MRR and its share per value of ``dim``, for one month or summed over all rows.

    Segment values are free text, so their number is not bounded; the share's
    denominator is therefore one row, summed from the segments and joined back,
    rather than a window over every segment row.
    """
    rows = bridge if as_of is None else bridge.where(F.col("reporting_month") == F.lit(as_of).cast("date"))
    per = rows.groupBy(dim).agg(
        F.sum(cents("end_of_period_mrr")).alias("c"),
        F.count_distinct(F.when(F.col("end_of_period_mrr") > 0, F.col("customer_id"))).alias("customers"))
    total = per.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("total"), F.lit(1).alias("one"))
    return per.withColumn("one", F.lit(1)).join(F.broadcast(total), "one").select(dim, from_cents("c").alias("end_mrr"),
                      ratio_percentage(from_cents("c"), from_cents("total")).alias("share_percentage"),
                      "customers")


def mrr_waterfall(bridge: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Six ordered steps: opening MRR of the first month, the four flows, closing MRR of the last month."""
    rows = bridge
    if start is not None:
        rows = rows.where(F.col("reporting_month") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("reporting_month") <= F.lit(end).cast("date"))
    monthly = rows.groupBy("reporting_month").agg(
        *[F.sum(cents(c)).alias(c) for c in ("start_of_period_mrr", "new_mrr", "expansion_mrr", "contraction_mrr",
                                             "lost_mrr", "end_of_period_mrr")])
    totals = monthly.agg(
        F.min_by("start_of_period_mrr", "reporting_month").alias("start"),
        F.sum("new_mrr").alias("new"), F.sum("expansion_mrr").alias("expansion"),
        F.sum("contraction_mrr").alias("contraction"), F.sum("lost_mrr").alias("lost"),
        F.max_by("end_of_period_mrr", "reporting_month").alias("end"))
    labels = ["start", *FLOWS, "end"]
    steps = [F.struct(F.lit(i + 1).cast("long").alias("step"), F.lit(label).alias("label"),
                      from_cents(F.coalesce(F.col(label), F.lit(0))).alias("amount"))
             for i, label in enumerate(labels)]
    return totals.select(F.explode(F.array(*steps)).alias("s")).select("s.*")


PERIOD_FORMATS = {"month": "yyyy-MM", "quarter": "yyyy-'Q'q", "year": "yyyy"}


def movements_over_time(bridge: DataFrame, period: str = "year") -> DataFrame:
    """The four flows per period (month, quarter or year) in long form, with the customers behind each."""
    if period not in PERIOD_FORMATS:
        raise ValueError(f"period must be one of {sorted(PERIOD_FORMATS)}")
    label = F.date_format("reporting_month", PERIOD_FORMATS[period]).alias(period)
    longer = bridge.select(label, "customer_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("movement"), cents(f"{f}_mrr").alias("c")) for f in FLOWS])).alias("m"))
    return (longer.groupBy(period, F.col("m.movement").alias("movement"))
            .agg(from_cents(F.sum("m.c")).alias("amount"),
                 F.count_distinct(F.when(F.col("m.c") != 0, F.col("customer_id"))).alias("customers")))


def movements_by_year(bridge: DataFrame) -> DataFrame:
    """The four flows per calendar year in long form, with the customers behind each."""
    return movements_over_time(bridge, "year")


def customer_counts(bridge: DataFrame, dim: str = "country") -> DataFrame:
    """Distinct customers behind each bridge measure, per month and value of ``dim``.

    The customer bridge has one row per customer and month, so within a month
    counting rows is counting distinct customers: six ``count_if`` in one pass
    instead of six distinct aggregates (which Spark would expand six-fold).
    """
    if dim not in ("country", "plan_name"):
        raise ValueError("dim must be 'country' or 'plan_name'")
    names = {"start_of_period_mrr": "start_customers", "new_mrr": "new_customers",
             "expansion_mrr": "expansion_customers", "contraction_mrr": "contraction_customers",
             "lost_mrr": "lost_customers", "end_of_period_mrr": "end_customers"}
    return bridge.groupBy("reporting_month", F.col(dim).alias("segment")).agg(
        *[F.count_if(F.col(src) != 0).alias(dst) for src, dst in names.items()])


def reactivations(movements: DataFrame) -> DataFrame:
    """New MRR from customers returning after their first active month, with the months they were away."""
    by_customer = Window.partitionBy("customer_id")
    earlier = by_customer.orderBy("reporting_month").rowsBetween(Window.unboundedPreceding, -1)
    active_month = F.when(F.col("end_of_period") > 0, F.col("reporting_month"))
    x = movements.select(
        "customer_id", "reporting_month", "new_mrr",
        F.min(active_month).over(by_customer).alias("first_active_month"),
        F.max(active_month).over(earlier).alias("_last_active"))
    x = x.where((F.col("new_mrr") > 0) & (F.col("reporting_month") > F.col("first_active_month")))
    away = ((F.year("reporting_month") - F.year("_last_active")) * 12
            + F.month("reporting_month") - F.month("_last_active")).cast("long")
    return x.select("customer_id", "reporting_month", "first_active_month", away.alias("months_away"), "new_mrr")


def arr_by_month(bridge: DataFrame) -> DataFrame:
    """Annual recurring revenue per month and plan, with active customers and revenue per customer."""
    g = bridge.groupBy("reporting_month", "plan_name").agg(
        F.sum(cents("end_of_period_mrr")).alias("c"),
        F.count_if(F.col("end_of_period_mrr") > 0).alias("active_customers"))
    mrr = from_cents("c")
    return g.select("reporting_month", "plan_name", mrr.alias("mrr"), round2(mrr * 12).alias("arr"),
                    "active_customers",
                    F.when(F.col("active_customers") > 0, round2(mrr / F.col("active_customers"))).alias("arpu"))


def retention_matrix(report: DataFrame, years: list[int] | None = None, plans: list[str] | None = None,
                     countries: list[str] | None = None, max_age: int = MAX_MATRIX_AGE) -> DataFrame:
    """Cohort x age retention in wide form, recomputed from summed MRR of the slice.

    The baseline is the slice's retained MRR at the cohort's smallest age;
    percentages are never averaged. Columns age_0 .. age_<max_age>.
    """
    rows = slice_report(report, years, plans, countries, year_column="cohort_year")
    g = rows.groupBy("cohort_month", "month_number").agg(F.sum(cents("retained_mrr_eur")).alias("c"))
    baseline = F.first("c").over(Window.partitionBy("cohort_month").orderBy("month_number"))
    pct = g.select("cohort_month", "month_number",
                   ratio_percentage(from_cents("c"), from_cents(baseline)).alias("pct"))
    ages = list(range(max_age + 1))
    wide = pct.groupBy("cohort_month").pivot("month_number", ages).agg(F.first("pct"))
    return wide.select("cohort_month", *[F.col(str(a)).cast("double").alias(f"age_{a}") for a in ages])


def _sum_r2(expr: str) -> str:
    return f"round(sum({expr}) * 100) / 100"


SLICE_REPORT_SQL = with_ctes(BRIDGE_CTES, select="SELECT * FROM customer_bridge")

MOVEMENT_KPIS_SQL = with_ctes(BRIDGE_CTES, select=f"""
SELECT COALESCE({_sum_r2('new_mrr')}, 0.0) AS total_new, COALESCE({_sum_r2('expansion_mrr')}, 0.0) AS total_expansion,
       COALESCE({_sum_r2('contraction_mrr')}, 0.0) AS total_contraction,
       COALESCE({_sum_r2('lost_mrr')}, 0.0) AS total_lost,
       count(DISTINCT CASE WHEN new_mrr <> 0 THEN customer_id END) AS new_customers,
       count(DISTINCT CASE WHEN expansion_mrr <> 0 THEN customer_id END) AS expanding_customers,
       count(DISTINCT CASE WHEN contraction_mrr <> 0 THEN customer_id END) AS contracting_customers,
       count(DISTINCT CASE WHEN lost_mrr <> 0 THEN customer_id END) AS lost_customers
FROM customer_bridge
""")

MRR_TREND_SQL = with_ctes(BRIDGE_CTES, select=f"""
SELECT reporting_month, end_mrr, active_customers, end_mrr = max(end_mrr) OVER () AS is_peak,
       end_mrr = min(end_mrr) OVER () AS is_low
FROM (SELECT reporting_month, {_sum_r2('end_of_period_mrr')} AS end_mrr,
             count(DISTINCT CASE WHEN end_of_period_mrr > 0 THEN customer_id END) AS active_customers
      FROM customer_bridge GROUP BY reporting_month)
""")


def _by_segment_sql(dim: str) -> str:
    return with_ctes(BRIDGE_CTES, select=f"""
SELECT {dim}, end_mrr,
       CASE WHEN sum(end_mrr) OVER () <> 0 THEN round(end_mrr / sum(end_mrr) OVER () * 100 * 100) / 100 END
         AS share_percentage, customers
FROM (SELECT {dim}, {_sum_r2('end_of_period_mrr')} AS end_mrr,
             count(DISTINCT CASE WHEN end_of_period_mrr > 0 THEN customer_id END) AS customers
      FROM customer_bridge GROUP BY {dim})
""")


MRR_BY_PLAN_SQL = _by_segment_sql("plan_name")
MRR_BY_COUNTRY_SQL = _by_segment_sql("country")

MRR_WATERFALL_SQL = with_ctes(BRIDGE_CTES, select="""
SELECT * FROM (
  WITH m AS (SELECT reporting_month, sum(start_of_period_mrr) AS s, sum(new_mrr) AS n, sum(expansion_mrr) AS e,
                    sum(contraction_mrr) AS c, sum(lost_mrr) AS l, sum(end_of_period_mrr) AS z
             FROM customer_bridge GROUP BY reporting_month),
       t AS (SELECT arg_min(s, reporting_month) AS s, sum(n) AS n, sum(e) AS e, sum(c) AS c, sum(l) AS l,
                    arg_max(z, reporting_month) AS z FROM m)
  SELECT CAST(1 AS BIGINT) AS step, 'start' AS label, COALESCE(round(s * 100) / 100, 0.0) AS amount FROM t
  UNION ALL SELECT 2, 'new', COALESCE(round(n * 100) / 100, 0.0) FROM t
  UNION ALL SELECT 3, 'expansion', COALESCE(round(e * 100) / 100, 0.0) FROM t
  UNION ALL SELECT 4, 'contraction', COALESCE(round(c * 100) / 100, 0.0) FROM t
  UNION ALL SELECT 5, 'lost', COALESCE(round(l * 100) / 100, 0.0) FROM t
  UNION ALL SELECT 6, 'end', COALESCE(round(z * 100) / 100, 0.0) FROM t)
""")

MOVEMENTS_BY_YEAR_SQL = with_ctes(BRIDGE_CTES, select="""
SELECT year, movement, round(sum(amount) * 100) / 100 AS amount,
       count(DISTINCT CASE WHEN amount <> 0 THEN customer_id END) AS customers
FROM (SELECT year, customer_id, 'new' AS movement, new_mrr AS amount FROM customer_bridge
      UNION ALL SELECT year, customer_id, 'expansion', expansion_mrr FROM customer_bridge
      UNION ALL SELECT year, customer_id, 'contraction', contraction_mrr FROM customer_bridge
      UNION ALL SELECT year, customer_id, 'lost', lost_mrr FROM customer_bridge)
GROUP BY year, movement
""")

CUSTOMER_COUNTS_SQL = with_ctes(BRIDGE_CTES, select="""
SELECT reporting_month, country AS segment,
       count(DISTINCT CASE WHEN start_of_period_mrr <> 0 THEN customer_id END) AS start_customers,
       count(DISTINCT CASE WHEN new_mrr <> 0 THEN customer_id END) AS new_customers,
       count(DISTINCT CASE WHEN expansion_mrr <> 0 THEN customer_id END) AS expansion_customers,
       count(DISTINCT CASE WHEN contraction_mrr <> 0 THEN customer_id END) AS contraction_customers,
       count(DISTINCT CASE WHEN lost_mrr <> 0 THEN customer_id END) AS lost_customers,
       count(DISTINCT CASE WHEN end_of_period_mrr <> 0 THEN customer_id END) AS end_customers
FROM customer_bridge GROUP BY reporting_month, country
""")

REACTIVATIONS_SQL = with_ctes(BRIDGE_CTES, select="""
SELECT customer_id, reporting_month, first_active_month,
       CAST(date_diff('month', last_active, reporting_month) AS BIGINT) AS months_away, new_mrr
FROM (SELECT *, min(CASE WHEN end_of_period > 0 THEN reporting_month END) OVER (PARTITION BY customer_id)
                  AS first_active_month,
             max(CASE WHEN end_of_period > 0 THEN reporting_month END) OVER (PARTITION BY customer_id
                  ORDER BY reporting_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_active
      FROM mrr_movements)
WHERE new_mrr > 0 AND reporting_month > first_active_month
""")

ARR_BY_MONTH_SQL = with_ctes(BRIDGE_CTES, select="""
SELECT reporting_month, plan_name, mrr, round(mrr * 12 * 100) / 100 AS arr, active_customers,
       CASE WHEN active_customers > 0 THEN round(mrr / active_customers * 100) / 100 END AS arpu
FROM (SELECT reporting_month, plan_name, round(sum(end_of_period_mrr) * 100) / 100 AS mrr,
             count(DISTINCT CASE WHEN end_of_period_mrr > 0 THEN customer_id END) AS active_customers
      FROM customer_bridge GROUP BY reporting_month, plan_name)
""")

_AGES = ", ".join(f"max(CASE WHEN month_number = {a} THEN pct END) AS age_{a}" for a in range(MAX_MATRIX_AGE + 1))

RETENTION_MATRIX_SQL = with_ctes(COHORT_CTES, select=f"""
SELECT cohort_month, {_AGES}
FROM (SELECT cohort_month, month_number,
             CASE WHEN base <> 0 THEN round(r / base * 100 * 100) / 100 END AS pct
      FROM (SELECT *, first_value(r) OVER (PARTITION BY cohort_month ORDER BY month_number) AS base
            FROM (SELECT cohort_month, month_number, round(sum(retained_mrr_eur) * 100) / 100 AS r
                  FROM cohort_report GROUP BY cohort_month, month_number)))
GROUP BY cohort_month
""")


def quick_ratio(bridge: DataFrame) -> DataFrame:
    """SaaS quick ratio per month: MRR gained (new + expansion) over MRR lost (contraction + lost).

    Above 1 the book grows from its own movements; null when nothing was lost.
    """
    gained = cents("new_mrr") + cents("expansion_mrr")
    lost = -(cents("contraction_mrr") + cents("lost_mrr"))
    return bridge.select("reporting_month", from_cents(gained).alias("gained_mrr"), from_cents(lost).alias("lost_mrr"),
                         F.when(lost != 0, round2(gained / lost)).alias("quick_ratio"))


QUICK_RATIO_SQL = with_ctes(BRIDGE_CTES, select="""
SELECT reporting_month, round((new_mrr + expansion_mrr) * 100) / 100 AS gained_mrr,
       round(-(contraction_mrr + lost_mrr) * 100) / 100 AS lost_mrr,
       CASE WHEN round(-(contraction_mrr + lost_mrr) * 100) <> 0
            THEN round(round((new_mrr + expansion_mrr) * 100) / round(-(contraction_mrr + lost_mrr) * 100) * 100) / 100
       END AS quick_ratio
FROM monthly_bridge
""")

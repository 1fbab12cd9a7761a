"""Customer retention analytics: NRR / GRR, renewals, plan migrations, cohort logos and lifetimes.

Inputs are the customer-month MRR table (one row per customer and month) and
the schedule. Year-ago comparisons are equi-joins on (customer, month), never
windows over a whole month, so no single task has to hold a month's customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.dates import month_start, months_between_whole
from mrrkit.functions.money import cents, from_cents, ratio_percentage, round2
from mrrkit.operators.quality import ALL_MODEL_CTES as ALL_CTES
from mrrkit.operators.sizing import broadcast_spine
from mrrkit.operators.sqlparts import with_ctes

UNKNOWN = "Unknown"


def _year_ago_base(customer_month: DataFrame, spine: DataFrame, lookback: int) -> DataFrame:
    """Per spine month m and customer with MRR > 0 at m - lookback: base and current MRR in cents."""
    base = (customer_month.where(F.col("mrr") > 0)
            .select("customer_id", F.add_months("reporting_month", lookback).alias("reporting_month"),
                    cents("mrr").alias("base")))
    months = broadcast_spine(spine.select("reporting_month"))
    base = base.join(months, "reporting_month")
    current = customer_month.select("customer_id", "reporting_month", cents("mrr").alias("cur"))
    return base.join(current, ["customer_id", "reporting_month"], "left").withColumn(
        "cur", F.coalesce("cur", F.lit(0)))


def net_revenue_retention(customer_month: DataFrame, spine: DataFrame, lookback: int = 12) -> DataFrame:
    """Trailing net revenue retention: MRR today of the customers who had MRR a year ago."""
    x = _year_ago_base(customer_month, spine, lookback)
    g = x.groupBy("reporting_month").agg(F.count(F.lit(1)).alias("base_customers"),
                                         F.sum("base").alias("b"), F.sum("cur").alias("c"))
    return g.select("reporting_month", "base_customers", from_cents("b").alias("base_mrr"),
                    from_cents("c").alias("current_mrr"),
                    ratio_percentage(from_cents("c"), from_cents("b")).alias("nrr_percentage"))


def gross_revenue_retention(customer_month: DataFrame, spine: DataFrame, lookback: int = 12) -> DataFrame:
    """Trailing gross revenue retention: as NRR but each customer capped at their year-ago MRR, floored at 0."""
    x = _year_ago_base(customer_month, spine, lookback)
    kept = F.greatest(F.least("cur", "base"), F.lit(0))
    g = x.groupBy("reporting_month").agg(F.count(F.lit(1)).alias("base_customers"),
                                         F.sum("base").alias("b"), F.sum(kept).alias("r"))
    return g.select("reporting_month", "base_customers", from_cents("b").alias("base_mrr"),
                    from_cents("r").alias("retained_mrr"),
                    ratio_percentage(from_cents("r"), from_cents("b")).alias("grr_percentage"))


def plan_migrations(schedule: DataFrame, max_gap_months: int = 13) -> DataFrame:
    """Plan changes between consecutive contract starts of a customer, with the MRR moved."""
    starts = (schedule.where(F.col("customer_id").isNotNull() & (F.col("subscription_month_number") == 0))
              .groupBy("customer_id", "subscription_start_month")
              .agg(F.max("plan_name").alias("plan"), F.sum(F.coalesce(cents("monthly_mrr"), F.lit(0))).alias("c")))
    w = Window.partitionBy("customer_id").orderBy("subscription_start_month")
    pairs = starts.select(
        "customer_id", F.coalesce("plan", F.lit(UNKNOWN)).alias("from_plan"), F.col("c").alias("from_c"),
        F.col("subscription_start_month").alias("from_start"),
        F.lead("subscription_start_month").over(w).alias("to_start"),
        F.coalesce(F.lead("plan").over(w), F.lit(UNKNOWN)).alias("to_plan"), F.lead("c").over(w).alias("to_c"))
    pairs = pairs.where(F.col("to_start").isNotNull()
                        & (months_between_whole("to_start", "from_start") <= max_gap_months))
    return pairs.groupBy("from_plan", "to_plan").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("customer_id").alias("customers"),
        from_cents(F.sum(F.col("to_c") - F.col("from_c"))).alias("mrr_change"))


def renewal_outcomes(customer_month: DataFrame, schedule: DataFrame, term_months: int = 12) -> DataFrame:
    """For each month after a contract year ends: customers ending, renewing and churning, and their MRR."""
    ends = (schedule.where(F.col("customer_id").isNotNull()
                           & (F.col("subscription_month_number") == term_months - 1))
            .select("customer_id", "reporting_month").distinct())
    cm = customer_month.select("customer_id", "reporting_month", cents("mrr").alias("c"))
    at_end = ends.join(cm, ["customer_id", "reporting_month"], "left")
    nxt = cm.select("customer_id", F.add_months("reporting_month", -1).alias("reporting_month"),
                    F.col("c").alias("n"))
    x = at_end.join(nxt, ["customer_id", "reporting_month"], "left")
    g = x.groupBy(F.add_months("reporting_month", 1).alias("renewal_month")).agg(
        F.count(F.lit(1)).alias("ending_customers"),
        F.count_if(F.coalesce("n", F.lit(0)) > 0).alias("renewed"),
        F.sum(F.coalesce("c", F.lit(0))).alias("e"), F.sum(F.coalesce("n", F.lit(0))).alias("nx"))
    return g.select("renewal_month", "ending_customers", "renewed",
                    (F.col("ending_customers") - F.col("renewed")).alias("churned"),
                    from_cents("e").alias("ending_mrr"), from_cents("nx").alias("next_mrr"),
                    ratio_percentage("renewed", "ending_customers").alias("renewal_rate_percentage"))


def upcoming_renewals(schedule: DataFrame, as_of: str = "2025-06-01", horizon_months: int = 3,
                      term_months: int = 12) -> DataFrame:
    """Contract years ending within ``horizon_months`` from ``as_of``, with the MRR at stake."""
    a = month_start(F.lit(as_of).cast("date"))
    s = schedule.where(F.col("customer_id").isNotNull())
    ending = s.where((F.col("subscription_month_number") == term_months - 1)
                     & (F.col("reporting_month") >= a)
                     & (F.col("reporting_month") < F.add_months(a, horizon_months)))
    g = ending.groupBy("customer_id", "subscription_id", F.col("reporting_month").alias("last_month")).agg(
        F.sum(F.coalesce(cents("monthly_mrr"), F.lit(0))).alias("c"), F.max("country").alias("country"),
        F.max("plan_name").alias("plan_name"))
    later = (s.select("customer_id", F.add_months("reporting_month", -1).alias("last_month")).distinct()
             .withColumn("renewed_already", F.lit(True)))
    x = g.join(later, ["customer_id", "last_month"], "left")
    return x.select("customer_id", "subscription_id", "last_month", from_cents("c").alias("mrr_at_stake"),
                    "country", "plan_name", F.coalesce("renewed_already", F.lit(False)).alias("renewed_already"))


def logo_churn_by_month(bridge: DataFrame) -> DataFrame:
    """Customers lost per month as a share of the customers who opened the month with MRR.

    One bridge row per customer and month, so each count is a row count.
    """
    g = bridge.groupBy("reporting_month").agg(
        F.count_if(F.col("start_of_period_mrr") > 0).alias("opening_customers"),
        F.count_if(F.col("lost_mrr") < 0).alias("lost_customers"),
        F.count_if(F.col("new_mrr") > 0).alias("new_customers"))
    return g.select("reporting_month", "opening_customers", "lost_customers", "new_customers",
                    ratio_percentage("lost_customers", "opening_customers").alias("logo_churn_percentage"))


def churn_by_term_age(movements: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Lost and contracted MRR by customer age at the time of the loss.

    A customer has one movement per month and so one at each age: counting rows counts customers.
    """
    m = movements.where((F.col("lost_mrr") < 0) | (F.col("contraction_mrr") < 0))
    x = m.join(cohorts.select("customer_id", "cohort_month"), "customer_id")
    x = x.withColumn("age", months_between_whole("reporting_month", "cohort_month"))
    return x.groupBy("age").agg(
        F.count_if(F.col("lost_mrr") < 0).alias("lost_customers"),
        from_cents(F.sum(cents("lost_mrr"))).alias("lost_mrr"),
        F.count_if(F.col("contraction_mrr") < 0).alias("contracting_customers"),
        from_cents(F.sum(cents("contraction_mrr"))).alias("contraction_mrr"))


def cohort_customer_counts(customer_month: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Paying customers per cohort and age, with logo retention against the cohort's first month.

    A customer has one row per month and so one at each age: counting rows counts customers.
    """
    x = customer_month.join(cohorts.select("customer_id", "cohort_month"), "customer_id")
    x = x.withColumn("month_number", months_between_whole("reporting_month", "cohort_month"))
    g = x.groupBy("cohort_month", "month_number").agg(
        F.count_if(F.col("mrr") > 0).alias("active_customers"))
    base = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return g.select("cohort_month", "month_number", "active_customers",
                    ratio_percentage("active_customers", base).alias("logo_retention_percentage"))


def cumulative_cohort_revenue(cohort_summary: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Running total of each cohort's retained MRR by age, and that total per acquired customer."""
    w = (Window.partitionBy("cohort_month").orderBy("month_number")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    x = cohort_summary.select("cohort_month", "month_number",
                              F.sum(cents("retained_mrr")).over(w).alias("cum")).join(sizes, "cohort_month", "left")
    cum = from_cents("cum")
    return x.select("cohort_month", "month_number", cum.alias("cumulative_mrr"),
                    F.coalesce("cohort_size", F.lit(0)).cast("long").alias("cohort_size"),
                    F.when(F.col("cohort_size") > 0, round2(cum / F.col("cohort_size"))).alias(
                        "revenue_per_customer"))


def signup_to_cohort_gap(users: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Months from signup to first scheduled revenue, per signup month."""
    signed = (users.where(F.col("signup_date").isNotNull()).groupBy("user_id")
              .agg(month_start(F.min("signup_date")).alias("signup_month")))
    c = cohorts.select(F.col("customer_id").alias("user_id"), "cohort_month")
    x = signed.join(c, "user_id", "left").withColumn("gap", months_between_whole("cohort_month", "signup_month"))
    return x.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("signed_up"), F.count("cohort_month").alias("converted"),
        round2(F.avg("gap")).alias("avg_gap_months"),
        F.count_if(F.col("cohort_month") < F.col("signup_month")).alias("negative_gaps"))


def customer_lifetime(customer_month: DataFrame, spine: DataFrame) -> DataFrame:
    """One row per customer: first and last active month, months active, lifetime MRR, reactivations, still active.

    A customer is still active who has MRR in the latest month in which anyone has.
    """
    latest = customer_month.where("mrr > 0").agg(F.max("reporting_month").alias("reporting_month"), F.lit(True).alias("last"))
    steps = broadcast_spine(spine.join(latest, "reporting_month", "left").select(
        "reporting_month", "month_index", F.coalesce("last", F.lit(False)).alias("_is_last")))
    cm = customer_month.select("customer_id", "reporting_month", cents("mrr").alias("c")).join(steps,
                                                                                              "reporting_month")
    w = Window.partitionBy("customer_id").orderBy("month_index")
    prev = F.when(F.lag("month_index").over(w) == F.col("month_index") - 1, F.lag("c").over(w))
    active = F.col("c") > 0
    x = cm.select("customer_id", "reporting_month", "month_index", "_is_last", "c", prev.alias("prev"),
                  F.min(F.when(active, F.col("reporting_month"))).over(Window.partitionBy("customer_id")).alias(
                      "first"))
    comeback = active & (F.col("prev").isNull() | (F.col("prev") == 0)) & (F.col("reporting_month") > F.col("first"))
    return x.groupBy("customer_id").agg(
        F.min(F.when(active, F.col("reporting_month"))).alias("first_active_month"),
        F.max(F.when(active, F.col("reporting_month"))).alias("last_active_month"),
        F.count_if(active).alias("active_months"),
        from_cents(F.sum("c")).alias("lifetime_mrr"),
        F.count_if(comeback).alias("reactivations"),
        F.max(active & F.col("_is_last")).alias("active_at_end"))


# Reference SQL for the analytics above.

def _year_ago_sql(measure: str, name: str, pct: str) -> str:
    return with_ctes(ALL_CTES, select=f"""
SELECT reporting_month, base_customers, round(b * 100) / 100 AS base_mrr, round(x * 100) / 100 AS {name},
       CASE WHEN b <> 0 THEN round(x / b * 100 * 100) / 100 END AS {pct}
FROM (SELECT s.reporting_month, count(*) AS base_customers, sum(p.mrr) AS b, sum({measure}) AS x
      FROM month_spine s
      JOIN customer_month_mrr p ON p.reporting_month = CAST(s.reporting_month - INTERVAL 12 MONTH AS DATE) AND p.mrr > 0
      LEFT JOIN customer_month_mrr c ON c.customer_id = p.customer_id AND c.reporting_month = s.reporting_month
      GROUP BY s.reporting_month)
""")


NET_REVENUE_RETENTION_SQL = _year_ago_sql("COALESCE(c.mrr, 0)", "current_mrr", "nrr_percentage")
GROSS_REVENUE_RETENTION_SQL = _year_ago_sql("greatest(least(COALESCE(c.mrr, 0), p.mrr), 0)", "retained_mrr",
                                            "grr_percentage")

PLAN_MIGRATIONS_SQL = with_ctes(ALL_CTES, select="""
SELECT from_plan, to_plan, count(*) AS transitions, count(DISTINCT customer_id) AS customers,
       round(sum(to_mrr - from_mrr) * 100) / 100 AS mrr_change
FROM (SELECT customer_id, COALESCE(plan, 'Unknown') AS from_plan, mrr AS from_mrr, start AS from_start,
             lead(start) OVER w AS to_start, COALESCE(lead(plan) OVER w, 'Unknown') AS to_plan,
             lead(mrr) OVER w AS to_mrr
      FROM (SELECT customer_id, subscription_start_month AS start, max(plan_name) AS plan,
                   sum(COALESCE(monthly_mrr, 0)) AS mrr
            FROM revenue_schedule WHERE customer_id IS NOT NULL AND subscription_month_number = 0 GROUP BY 1, 2)
      WINDOW w AS (PARTITION BY customer_id ORDER BY start))
WHERE to_start IS NOT NULL AND date_diff('month', from_start, to_start) <= 13
GROUP BY from_plan, to_plan
""")

RENEWAL_OUTCOMES_SQL = with_ctes(ALL_CTES, select="""
SELECT renewal_month, ending_customers, renewed, ending_customers - renewed AS churned,
       round(e * 100) / 100 AS ending_mrr, round(n * 100) / 100 AS next_mrr,
       round(renewed / ending_customers * 100 * 100) / 100 AS renewal_rate_percentage
FROM (SELECT CAST(t.reporting_month + INTERVAL 1 MONTH AS DATE) AS renewal_month, count(*) AS ending_customers,
             count(*) FILTER (WHERE COALESCE(n.mrr, 0) > 0) AS renewed,
             sum(COALESCE(c.mrr, 0)) AS e, sum(COALESCE(n.mrr, 0)) AS n
      FROM (SELECT DISTINCT customer_id, reporting_month FROM revenue_schedule
            WHERE customer_id IS NOT NULL AND subscription_month_number = 11) t
      LEFT JOIN customer_month_mrr c ON c.customer_id = t.customer_id AND c.reporting_month = t.reporting_month
      LEFT JOIN customer_month_mrr n ON n.customer_id = t.customer_id
           AND n.reporting_month = CAST(t.reporting_month + INTERVAL 1 MONTH AS DATE)
      GROUP BY 1)
""")

UPCOMING_RENEWALS_SQL = with_ctes(ALL_CTES, select="""
SELECT g.customer_id, g.subscription_id, g.last_month, round(g.mrr * 100) / 100 AS mrr_at_stake, g.country,
       g.plan_name,
       EXISTS (SELECT 1 FROM revenue_schedule s WHERE s.customer_id = g.customer_id
               AND s.reporting_month = CAST(g.last_month + INTERVAL 1 MONTH AS DATE)) AS renewed_already
FROM (SELECT customer_id, subscription_id, reporting_month AS last_month, sum(COALESCE(monthly_mrr, 0)) AS mrr,
             max(country) AS country, max(plan_name) AS plan_name
      FROM revenue_schedule
      WHERE customer_id IS NOT NULL AND subscription_month_number = 11
        AND reporting_month >= DATE '2025-06-01' AND reporting_month < DATE '2025-09-01'
      GROUP BY 1, 2, 3) g
""")

CHURN_BY_TERM_AGE_SQL = with_ctes(ALL_CTES, select="""
SELECT CAST(date_diff('month', c.cohort_month, m.reporting_month) AS BIGINT) AS age,
       count(DISTINCT CASE WHEN m.lost_mrr < 0 THEN m.customer_id END) AS lost_customers,
       round(sum(m.lost_mrr) * 100) / 100 AS lost_mrr,
       count(DISTINCT CASE WHEN m.contraction_mrr < 0 THEN m.customer_id END) AS contracting_customers,
       round(sum(m.contraction_mrr) * 100) / 100 AS contraction_mrr
FROM mrr_movements m JOIN customer_cohorts c ON c.customer_id = m.customer_id
WHERE m.lost_mrr < 0 OR m.contraction_mrr < 0
GROUP BY 1
""")

COHORT_CUSTOMER_COUNTS_SQL = with_ctes(ALL_CTES, select="""
SELECT cohort_month, month_number, active_customers,
       CASE WHEN base <> 0 THEN round(active_customers / base * 100 * 100) / 100 END AS logo_retention_percentage
FROM (SELECT *, max(CASE WHEN month_number = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS base
      FROM (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.reporting_month) AS BIGINT) AS month_number,
                   count(DISTINCT CASE WHEN m.mrr > 0 THEN m.customer_id END) AS active_customers
            FROM customer_month_mrr m JOIN customer_cohorts c ON c.customer_id = m.customer_id GROUP BY 1, 2))
""")

CUMULATIVE_COHORT_REVENUE_SQL = with_ctes(ALL_CTES, select="""
SELECT r.cohort_month, r.month_number, round(r.cum * 100) / 100 AS cumulative_mrr,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS cohort_size,
       CASE WHEN s.n > 0 THEN round((round(r.cum * 100) / 100) / s.n * 100) / 100 END AS revenue_per_customer
FROM (SELECT cohort_month, month_number, sum(retained_mrr) OVER (PARTITION BY cohort_month ORDER BY month_number
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM cohort_retention) r
LEFT JOIN (SELECT cohort_month, count(*) AS n FROM customer_cohorts GROUP BY 1) s ON s.cohort_month = r.cohort_month
""")

SIGNUP_TO_COHORT_GAP_SQL = with_ctes(ALL_CTES, select="""
SELECT signup_month, count(*) AS signed_up, count(cohort_month) AS converted,
       round(avg(date_diff('month', signup_month, cohort_month)) * 100) / 100 AS avg_gap_months,
       count(*) FILTER (WHERE cohort_month < signup_month) AS negative_gaps
FROM (SELECT u.user_id, CAST(date_trunc('month', min(u.signup_date)) AS DATE) AS signup_month
      FROM clean_users u WHERE u.signup_date IS NOT NULL GROUP BY u.user_id) s
LEFT JOIN customer_cohorts c ON c.customer_id = s.user_id
GROUP BY signup_month
""")

CUSTOMER_LIFETIME_SQL = with_ctes(ALL_CTES, select="""
SELECT customer_id, min(CASE WHEN mrr > 0 THEN reporting_month END) AS first_active_month,
       max(CASE WHEN mrr > 0 THEN reporting_month END) AS last_active_month,
       count(*) FILTER (WHERE mrr > 0) AS active_months, round(sum(mrr) * 100) / 100 AS lifetime_mrr,
       count(*) FILTER (WHERE mrr > 0 AND COALESCE(prev, 0) = 0 AND reporting_month > first_active) AS reactivations,
       COALESCE(bool_or(mrr > 0 AND reporting_month = (SELECT max(reporting_month) FROM customer_month_mrr WHERE mrr > 0)), false) AS active_at_end
FROM (SELECT m.*, s.month_index,
             CASE WHEN lag(s.month_index) OVER w = s.month_index - 1 THEN lag(m.mrr) OVER w END AS prev,
             min(CASE WHEN m.mrr > 0 THEN m.reporting_month END) OVER (PARTITION BY m.customer_id) AS first_active
      FROM customer_month_mrr m JOIN month_spine s ON s.reporting_month = m.reporting_month
      WINDOW w AS (PARTITION BY m.customer_id ORDER BY s.month_index))
GROUP BY customer_id
""")


def age_ratios(cohort_summary: DataFrame) -> DataFrame:
    """Pooled age-to-age ratios f(a) = sum R(c, a+1) / sum R(c, a) over cohorts having both ages."""
    r = cohort_summary.where(F.col("retained_mrr").isNotNull()).select(
        "cohort_month", "month_number", cents("retained_mrr").alias("c"))
    nxt = r.select("cohort_month", (F.col("month_number") - 1).alias("month_number"), F.col("c").alias("n"))
    g = r.join(nxt, ["cohort_month", "month_number"]).groupBy("month_number").agg(
        F.sum("c").alias("d"), F.sum("n").alias("u"))
    return g.select(F.col("month_number").alias("age"),
                    F.when(F.col("d") != 0, from_cents("u") / from_cents("d")).alias("ratio"))


def retention_projection(cohort_summary: DataFrame, max_age: int = 35) -> DataFrame:
    """Project each cohort's retained MRR past its last observed age with the pooled age-to-age ratios.

    The ratio table has one row per age (bounded by ``max_age``), so it is
    collected and applied to every cohort as a literal array; each cohort's
    projection is a running product along that array, stopping at the first
    age whose ratio is undefined.
    """
    ratios = {r["age"]: r["ratio"] for r in age_ratios(cohort_summary).where(F.col("age") < max_age).collect()}
    factors = F.array(*[F.lit(ratios.get(a)).cast("double") for a in range(max_age)])
    last = (cohort_summary.where(F.col("retained_mrr").isNotNull())
            .groupBy("cohort_month").agg(F.max_by("retained_mrr", "month_number").alias("r_last"),
                                         F.max("month_number").alias("last_age"))
            .where(F.col("last_age") < max_age))
    ages = last.select("cohort_month", "r_last", "last_age",
                       F.explode(F.sequence(F.col("last_age") + 1, F.lit(max_age).cast("long"))).alias("month_number"))
    span = F.slice(factors, (F.col("last_age") + 1).cast("int"), (F.col("month_number") - F.col("last_age")).cast("int"))
    product = F.aggregate(span, F.col("r_last"), lambda acc, f: acc * f)
    out = ages.select("cohort_month", F.col("month_number").cast("long").alias("month_number"),
                      product.alias("projected_mrr"))
    return out.where(F.col("projected_mrr").isNotNull())


RETENTION_PROJECTION_SQL = with_ctes(ALL_CTES, select="""
SELECT * FROM (
  WITH RECURSIVE
    r AS (SELECT cohort_month, month_number, retained_mrr FROM cohort_retention WHERE retained_mrr IS NOT NULL),
    f AS (SELECT a.month_number AS age,
                 CASE WHEN sum(a.retained_mrr) <> 0 THEN sum(b.retained_mrr) / sum(a.retained_mrr) END AS ratio
          FROM r a JOIN r b ON b.cohort_month = a.cohort_month AND b.month_number = a.month_number + 1
          GROUP BY a.month_number),
    l AS (SELECT cohort_month, max(month_number) AS last_age, arg_max(retained_mrr, month_number) AS r_last
          FROM r GROUP BY cohort_month HAVING max(month_number) < 35),
    p(cohort_month, month_number, projected_mrr) AS (
      SELECT l.cohort_month, l.last_age + 1, l.r_last * f.ratio FROM l JOIN f ON f.age = l.last_age
      WHERE f.ratio IS NOT NULL
      UNION ALL
      SELECT p.cohort_month, p.month_number + 1, p.projected_mrr * f.ratio FROM p JOIN f ON f.age = p.month_number
      WHERE p.month_number < 35 AND f.ratio IS NOT NULL)
  SELECT cohort_month, CAST(month_number AS BIGINT) AS month_number, projected_mrr FROM p)
""")

LOGO_CHURN_BY_MONTH_SQL = with_ctes(ALL_CTES, select="""
SELECT reporting_month, opening_customers, lost_customers, new_customers,
       CASE WHEN opening_customers <> 0 THEN round(lost_customers / opening_customers * 100 * 100) / 100 END
         AS logo_churn_percentage
FROM (SELECT reporting_month, count(*) FILTER (WHERE start_of_period_mrr > 0) AS opening_customers,
             count(*) FILTER (WHERE lost_mrr < 0) AS lost_customers, count(*) FILTER (WHERE new_mrr > 0) AS new_customers
      FROM customer_bridge GROUP BY reporting_month)
""")

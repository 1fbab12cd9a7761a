"""Revenue insights: top customers, concentration, bookings by currency, tax, deferral, seats, timing.

Where a report needs facts from the order table and labels from a dimension,
the orders are first aggregated per subscription (a partial aggregate on each
partition), so a subscription that holds a large share of all orders is
reduced to a few rows before any shuffle or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.dates import month_start
from mrrkit.functions.money import DEFAULT_TERM_MONTHS, cents, from_cents, net_revenue, ratio_percentage, round2
from mrrkit.operators.quality import ALL_MODEL_CTES as ALL_CTES
from mrrkit.operators.revenue import subscriptions_with_users
from mrrkit.operators.sqlparts import with_ctes


def top_customers_by_mrr(customer_month: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest MRR in each month, with rank and share of the month.

    Ranking is by MRR descending, then customer id. The rank filter lets Spark
    insert a per-partition group limit before the shuffle, so each month's
    sort sees at most ``k`` rows per map partition rather than all customers.
    """
    pos = customer_month.where(F.col("mrr") > 0).select("reporting_month", "customer_id", cents("mrr").alias("c"))
    w = Window.partitionBy("reporting_month").orderBy(F.col("c").desc(), F.col("customer_id").asc())
    top = pos.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
    totals = pos.groupBy("reporting_month").agg(F.sum("c").alias("t"))
    x = top.join(totals, "reporting_month")
    return x.select("reporting_month", "rank", "customer_id", from_cents("c").alias("mrr"),
                    ratio_percentage(from_cents("c"), from_cents("t")).alias("share_percentage"))


def revenue_concentration(customer_month: DataFrame) -> DataFrame:
    """Per month: customers, total MRR, share of the top 1 % and 10 % of customers, and the HHI.

    Customers are first counted per month and amount, so those on the same price are one row, and running counts
    over the distinct amounts say how many of each belong to the top. Customers tied at the cut need no order among
    themselves. The HHI is the sum of squared amounts over the squared total.
    """
    amounts = (customer_month.where(F.col("mrr") > 0).groupBy("reporting_month", cents("mrr").alias("c"))
               .agg(F.count(F.lit(1)).alias("k")))
    month = Window.partitionBy("reporting_month")
    larger = month.orderBy(F.col("c").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = amounts.select("reporting_month", "c", "k", F.sum("k").over(month).alias("n"),
                            F.coalesce(F.sum("k").over(larger), F.lit(0)).alias("before"))

    def top(fraction: float) -> Column:
        wanted = F.ceil(F.lit(fraction) * F.col("n")) - F.col("before")
        return F.sum(F.col("c") * F.greatest(F.lit(0), F.least(F.col("k"), wanted)))

    amount = F.col("c").cast("double")
    g = ranked.groupBy("reporting_month").agg(
        F.sum("k").alias("n"), F.sum(F.col("c") * F.col("k")).alias("t"), F.sum(amount * amount * F.col("k")).alias("sq"),
        top(0.01).alias("t1"), top(0.10).alias("t10"))
    total = from_cents("t")
    return g.select("reporting_month", F.col("n").cast("long").alias("customers"), total.alias("total_mrr"),
                    ratio_percentage(from_cents("t1"), total).alias("top_1pct_share"),
                    ratio_percentage(from_cents("t10"), total).alias("top_10pct_share"),
                    (F.col("sq") / (F.col("t").cast("double") * F.col("t").cast("double"))).alias("hhi"))


def revenue_by_currency(orders: DataFrame) -> DataFrame:
    """Bookings per checkout currency and month: gross local, net of tax local, and in EUR."""
    net_local = F.try_divide("gross_amount", F.lit(1.0) + F.col("tax_percentage"))
    return orders.groupBy("currency", month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        round2(F.sum("gross_amount")).alias("gross_local"),
        round2(F.sum(net_local)).alias("net_local"),
        round2(F.sum(net_local * F.col("exchange_rate"))).alias("net_eur"),
        F.count_if(F.col("exchange_rate").isNull() | F.col("gross_amount").isNull()).alias("unconverted_orders"))


def tax_by_country(orders: DataFrame, subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Tax collected in EUR per customer country and order year.

    Orders are summed per subscription and year before they meet the
    subscription and user dimension, which carries the country.
    """
    net = net_revenue("gross_amount", "tax_percentage", "exchange_rate")
    tax = (F.col("gross_amount") - F.try_divide("gross_amount", F.lit(1.0) + F.col("tax_percentage"))) * F.col(
        "exchange_rate")
    per_sub = orders.groupBy("subscription_id", F.year(month_start("order_date")).cast("long").alias("order_year")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(tax).alias("tax"), F.sum(net).alias("net"),
        F.count_if(F.col("tax_percentage") == 0).alias("zero_tax_orders"))
    dims = subscriptions_with_users(subscriptions, users).select(F.col("subscription_id").alias("_sid"), "country")
    x = per_sub.join(dims, per_sub["subscription_id"] == dims["_sid"], "left")
    return x.groupBy("country", "order_year").agg(
        F.sum("orders").alias("orders"), round2(F.sum("tax")).alias("tax_eur"), round2(F.sum("net")).alias("net_eur"),
        F.sum("zero_tax_orders").alias("zero_tax_orders"))


def deferred_revenue(base: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per month: revenue billed at contract start, revenue recognised by the schedule, and the deferred balance."""
    billed = (base.where(F.col("subscription_start_month").isNotNull() & F.col("net_revenue_eur").isNotNull())
              .groupBy(F.col("subscription_start_month").alias("month")).agg(F.sum("net_revenue_eur").alias("b")))
    recognised = schedule.groupBy(F.col("reporting_month").alias("month")).agg(F.sum(cents("monthly_mrr")).alias("r"))
    x = billed.join(recognised, "month", "full").select(
        "month", F.coalesce("b", F.lit(0.0)).alias("b"), F.coalesce("r", F.lit(0)).alias("r"))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return x.select("month", round2("b").alias("billed_eur"), from_cents("r").alias("recognised_eur"),
                    round2(F.sum("b").over(w) - from_cents(F.sum("r").over(w))).alias("deferred_balance"))


def seat_revenue_by_plan(schedule: DataFrame) -> DataFrame:
    """Scheduled MRR per licence by plan and month, over subscriptions with licences."""
    seated = (F.col("number_of_licenses") > 0) & F.col("monthly_mrr").isNotNull()
    g = schedule.groupBy("reporting_month", "plan_name").agg(
        F.sum(F.when(seated, cents("monthly_mrr"))).alias("c"),
        F.sum(F.when(seated, F.col("number_of_licenses"))).alias("lic"),
        F.sum(F.when(F.col("number_of_licenses") == 0, cents("monthly_mrr"))).alias("z"))
    mrr = from_cents(F.coalesce("c", F.lit(0)))
    lic = F.coalesce("lic", F.lit(0)).cast("long")
    return g.select("reporting_month", "plan_name", mrr.alias("mrr"), lic.alias("licences"),
                    F.when(lic != 0, round2(mrr / lic)).alias("mrr_per_licence"),
                    from_cents(F.coalesce("z", F.lit(0))).alias("zero_licence_mrr"))


def segment_mrr_by_month(schedule: DataFrame, term_months: int = DEFAULT_TERM_MONTHS) -> DataFrame:
    """Scheduled MRR per month, country and each order's own plan, with customers and orders.

    Every order has the same amount in all months of its term, so the first month tells the rest. Customers and orders are
    grouped by the start months of their terms in a segment; only these groups are spread over the months, not the orders.
    """
    segment = ["country", "plan_name"]
    terms = (schedule.where(F.col("customer_id").isNotNull() & (F.col("subscription_month_number") == 0))
             .withColumn("country", F.coalesce("country", F.lit("Unknown"))))

    def distinct_by_starts(key: str) -> DataFrame:
        starts = (terms.where(F.col(key).isNotNull()).groupBy(key, *segment)
                  .agg(F.array_sort(F.collect_set("subscription_start_month")).alias("starts")))
        return starts.groupBy("starts", *segment).agg(F.count(F.lit(1)).alias("n"))

    def months_from(start: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(term_months - 1)), lambda n: F.add_months(start, n))

    none = F.lit(None).cast("long")
    mrr = (terms.groupBy("subscription_start_month", *segment).agg(F.sum(cents("monthly_mrr")).alias("c"))
           .select(F.array("subscription_start_month").alias("starts"), *segment, "c", none.alias("customers"), none.alias("orders")))
    customers = distinct_by_starts("customer_id").select("starts", *segment, none.alias("c"), F.col("n").alias("customers"), none.alias("orders"))
    orders = distinct_by_starts("order_id").select("starts", *segment, none.alias("c"), none.alias("customers"), F.col("n").alias("orders"))
    months = F.array_distinct(F.flatten(F.transform("starts", months_from)))
    groups = mrr.unionByName(customers).unionByName(orders).withColumn("reporting_month", F.explode(months))
    return groups.groupBy("reporting_month", *segment).agg(
        from_cents(F.coalesce(F.sum("c"), F.lit(0))).alias("mrr"),
        F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"))


def payment_timing(orders: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """How many days payments fall from the contract start, bucketed per plan.

    Orders are counted per subscription and payment date before the join, so
    the join input is bounded by distinct (subscription, day) pairs.
    """
    per_day = (orders.where(F.col("order_date").isNotNull() & F.col("subscription_id").isNotNull())
               .groupBy("subscription_id", "order_date").agg(F.count(F.lit(1)).alias("n")))
    subs = subscriptions.where(F.col("start_date").isNotNull()).select("subscription_id", "plan_name", "start_date")
    x = per_day.join(subs, "subscription_id").withColumn(
        "lag_days", F.datediff("order_date", "start_date").cast("long"))
    lag = F.col("lag_days")
    bucket = (F.when(lag < -1, "before").when(lag <= 7, "on_time").when(lag <= 60, "late").otherwise("very_late"))
    return x.groupBy("plan_name", bucket.alias("bucket")).agg(
        F.sum("n").alias("orders"), F.min("lag_days").alias("min_lag"), F.max("lag_days").alias("max_lag"))


# Reference SQL for the insights above.
TOP_CUSTOMERS_BY_MRR_SQL = with_ctes(ALL_CTES, select="""
SELECT reporting_month, rank, customer_id, mrr, round(mrr / t * 100 * 100) / 100 AS share_percentage
FROM (SELECT reporting_month, customer_id, mrr,
             CAST(row_number() OVER (PARTITION BY reporting_month ORDER BY mrr DESC, customer_id) AS BIGINT) AS rank,
             sum(mrr) OVER (PARTITION BY reporting_month) AS t
      FROM customer_month_mrr WHERE mrr > 0)
WHERE rank <= 10
""")

REVENUE_CONCENTRATION_SQL = with_ctes(ALL_CTES, select="""
SELECT reporting_month, count(*) AS customers, round(sum(mrr) * 100) / 100 AS total_mrr,
       round(sum(mrr) FILTER (WHERE rn <= ceil(0.01 * n)) / sum(mrr) * 100 * 100) / 100 AS top_1pct_share,
       round(sum(mrr) FILTER (WHERE rn <= ceil(0.1 * n)) / sum(mrr) * 100 * 100) / 100 AS top_10pct_share,
       sum((mrr / t) * (mrr / t)) AS hhi
FROM (SELECT reporting_month, mrr, row_number() OVER (PARTITION BY reporting_month ORDER BY mrr DESC) AS rn,
             count(*) OVER (PARTITION BY reporting_month) AS n, sum(mrr) OVER (PARTITION BY reporting_month) AS t
      FROM customer_month_mrr WHERE mrr > 0)
GROUP BY reporting_month
""")

REVENUE_BY_CURRENCY_SQL = with_ctes(ALL_CTES, select="""
SELECT currency, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS orders,
       round(sum(gross_amount) * 100) / 100 AS gross_local,
       round(sum(gross_amount / (1 + tax_percentage)) * 100) / 100 AS net_local,
       round(sum(gross_amount / (1 + tax_percentage) * exchange_rate) * 100) / 100 AS net_eur,
       count(*) FILTER (WHERE exchange_rate IS NULL OR gross_amount IS NULL) AS unconverted_orders
FROM clean_orders GROUP BY 1, 2
""")

TAX_BY_COUNTRY_SQL = with_ctes(ALL_CTES, select="""
SELECT u.country, CAST(year(date_trunc('month', o.order_date)) AS BIGINT) AS order_year, count(*) AS orders,
       round(sum((o.gross_amount - o.gross_amount / (1 + o.tax_percentage)) * o.exchange_rate) * 100) / 100 AS tax_eur,
       round(sum((o.gross_amount / (1 + o.tax_percentage)) * o.exchange_rate) * 100) / 100 AS net_eur,
       count(*) FILTER (WHERE o.tax_percentage = 0) AS zero_tax_orders
FROM clean_orders o
LEFT JOIN clean_subscriptions s ON o.subscription_id = s.subscription_id
LEFT JOIN clean_users u ON s.customer_id = u.user_id
GROUP BY 1, 2
""")

DEFERRED_REVENUE_SQL = with_ctes(ALL_CTES, select="""
SELECT month, round(b * 100) / 100 AS billed_eur, round(r * 100) / 100 AS recognised_eur,
       round((sum(b) OVER w - sum(r) OVER w) * 100) / 100 AS deferred_balance
FROM (SELECT COALESCE(x.month, y.month) AS month, COALESCE(x.b, 0) AS b, COALESCE(y.r, 0) AS r
      FROM (SELECT subscription_start_month AS month, sum(net_revenue_eur) AS b FROM order_revenue
            WHERE subscription_start_month IS NOT NULL AND net_revenue_eur IS NOT NULL GROUP BY 1) x
      FULL JOIN (SELECT reporting_month AS month, sum(monthly_mrr) AS r FROM revenue_schedule GROUP BY 1) y
        ON x.month = y.month)
WINDOW w AS (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")

SEAT_REVENUE_BY_PLAN_SQL = with_ctes(ALL_CTES, select="""
SELECT reporting_month, plan_name, COALESCE(round(m * 100) / 100, 0.0) AS mrr, CAST(COALESCE(l, 0) AS BIGINT) AS licences,
       CASE WHEN COALESCE(l, 0) <> 0 THEN round(COALESCE(round(m * 100) / 100, 0) / l * 100) / 100 END AS mrr_per_licence,
       COALESCE(round(z * 100) / 100, 0.0) AS zero_licence_mrr
FROM (SELECT reporting_month, plan_name,
             sum(monthly_mrr) FILTER (WHERE number_of_licenses > 0 AND monthly_mrr IS NOT NULL) AS m,
             sum(number_of_licenses) FILTER (WHERE number_of_licenses > 0 AND monthly_mrr IS NOT NULL) AS l,
             sum(monthly_mrr) FILTER (WHERE number_of_licenses = 0) AS z
      FROM revenue_schedule GROUP BY 1, 2)
""")

SEGMENT_MRR_BY_MONTH_SQL = with_ctes(ALL_CTES, select="""
SELECT reporting_month, COALESCE(country, 'Unknown') AS country, plan_name,
       COALESCE(round(sum(monthly_mrr) * 100) / 100, 0.0) AS mrr, count(DISTINCT customer_id) AS customers,
       count(DISTINCT order_id) AS orders
FROM revenue_schedule WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3
""")

PAYMENT_TIMING_SQL = with_ctes(ALL_CTES, select="""
SELECT plan_name, bucket, count(*) AS orders, min(lag_days) AS min_lag, max(lag_days) AS max_lag
FROM (SELECT s.plan_name, CAST(o.order_date - s.start_date AS BIGINT) AS lag_days,
             CASE WHEN o.order_date - s.start_date < -1 THEN 'before' WHEN o.order_date - s.start_date <= 7 THEN 'on_time'
                  WHEN o.order_date - s.start_date <= 60 THEN 'late' ELSE 'very_late' END AS bucket
      FROM clean_orders o JOIN clean_subscriptions s ON o.subscription_id = s.subscription_id
      WHERE o.order_date IS NOT NULL AND s.start_date IS NOT NULL)
GROUP BY 1, 2
""")

"""Order revenue and the monthly revenue schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.dates import month_start
from mrrkit.functions.money import DEFAULT_TERM_MONTHS, cents, from_cents, monthly_revenue, net_revenue, round2
from mrrkit.operators.skew import salted_left_join
from mrrkit.operators.sqlparts import r2, with_ctes
from mrrkit.operators.staging import STAGING_CTES

ORDER_REVENUE_COLUMNS = ["order_id", "subscription_id", "customer_id", "country", "order_month",
                         "subscription_start_month", "subscription_end_month", "net_revenue_eur", "plan_name",
                         "number_of_licenses", "monthly_mrr"]

SCHEDULE_DDL = ("customer_id string, subscription_id string, order_id string, country string, plan_name string, "
                "number_of_licenses bigint, reporting_month date, subscription_start_month date, monthly_mrr double, "
                "subscription_month_number bigint")

SCHEDULE_COLUMNS = ["customer_id", "subscription_id", "order_id", "country", "plan_name", "number_of_licenses",
                    "reporting_month", "subscription_start_month", "monthly_mrr", "subscription_month_number"]


def subscriptions_with_users(subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Each staged subscription with its user's country (left join on customer_id = user_id).

    A user id present k times gives k rows; a missing user gives a null country.
    Joining the two dimensions first means the fact table is joined only once,
    on subscription_id.
    """
    u = users.select(F.col("user_id").alias("_user_id"), F.col("country"))
    return subscriptions.join(u, subscriptions["customer_id"] == u["_user_id"], "left").drop("_user_id")


def order_revenue(orders: DataFrame, subscriptions: DataFrame, users: DataFrame,
                  term_months: int = DEFAULT_TERM_MONTHS, hot_subscriptions: list | None = None) -> DataFrame:
    """Every staged order with customer, country, plan, month keys, net EUR revenue and unrounded MRR.

    Orders with no subscription or no user survive with nulls. The fact side
    (orders) can hold one subscription in a large share of its rows: the
    subscriptions named in ``hot_subscriptions`` are salted across several
    tasks (see :mod:`mrrkit.operators.skew`); AQE's skew-join splitting covers
    any hot key that was not named.
    """
    subs = subscriptions_with_users(subscriptions, users).select(
        F.col("subscription_id").alias("_sid"), "customer_id", "country", "plan_name", "number_of_licenses",
        "start_date", "end_date")
    joined = salted_left_join(orders, subs, "subscription_id", "_sid", hot_subscriptions or [])
    net = net_revenue("gross_amount", "tax_percentage", "exchange_rate")
    return joined.select(
        "order_id", "subscription_id", "customer_id", "country",
        month_start("order_date").alias("order_month"),
        month_start("start_date").alias("subscription_start_month"),
        month_start("end_date").alias("subscription_end_month"),
        net.alias("net_revenue_eur"),
        "plan_name", "number_of_licenses",
        monthly_revenue(net, term_months).alias("monthly_mrr"),
    )


def revenue_schedule(base: DataFrame, term_months: int = DEFAULT_TERM_MONTHS) -> DataFrame:
    """Spread each dated order over ``term_months`` months from its subscription's start month.

    Orders without a start month are dropped first (the filter runs before the
    expansion). Each remaining order gives exactly ``term_months`` rows whose
    MRR is the order's monthly revenue rounded to cents; repeated orders give
    repeated rows. Only the start month drives the schedule.
    """
    dated = base.where(F.col("subscription_start_month").isNotNull())
    return over_months(dated, term_months).select(
        "customer_id", "subscription_id", "order_id", "country", "plan_name", "number_of_licenses", "reporting_month",
        "subscription_start_month", round2("monthly_mrr").alias("monthly_mrr"), "subscription_month_number")


def over_months(dated: DataFrame, term_months: int) -> DataFrame:
    """Each row once for every month of its term, with ``subscription_month_number`` and ``reporting_month``."""
    if term_months < 1:
        raise ValueError("term_months must be at least 1")
    first, last = F.lit(0).cast("long"), F.lit(term_months - 1).cast("long")
    numbers = F.explode(F.sequence(first, last)) if term_months > 1 else first
    return dated.withColumn("subscription_month_number", numbers).withColumn(
        "reporting_month", F.add_months("subscription_start_month", F.col("subscription_month_number").cast("int")))


def paid_subscriptions(orders: DataFrame, subscriptions: DataFrame, users: DataFrame,
                       term_months: int = DEFAULT_TERM_MONTHS) -> DataFrame:
    """Each dated subscription that has orders, with the sum of their monthly instalments in cents and their number.

    Summing the orders first leaves one row per subscription to join, also for one that a large share of the orders
    pays for.
    """
    instalment = cents(round2(monthly_revenue(net_revenue("gross_amount", "tax_percentage", "exchange_rate"), term_months)))
    paid = (orders.where(F.col("subscription_id").isNotNull()).groupBy("subscription_id")
            .agg(F.sum(instalment).alias("instalment"), F.count(F.lit(1)).alias("paid_orders")))
    dated = subscriptions.where(F.col("start_date").isNotNull()).select(
        "subscription_id", "customer_id", "plan_name", "number_of_licenses",
        month_start("start_date").alias("subscription_start_month"))
    return subscriptions_with_users(by_customer(dated.join(paid, "subscription_id")), users)


def scheduled_subscriptions(schedule: DataFrame) -> DataFrame:
    """The same rows as :func:`paid_subscriptions`, from a whole stored schedule: every order's first month tells its term."""
    first = schedule.where(F.col("subscription_month_number") == 0)
    return by_customer(first.groupBy("customer_id", "subscription_id", "country", "plan_name", "number_of_licenses",
                                      "subscription_start_month")
                        .agg(F.sum(cents("monthly_mrr")).alias("instalment"), F.count(F.lit(1)).alias("paid_orders")))


def by_customer(df: DataFrame) -> DataFrame:
    """``df`` with all rows of a customer in one partition.

    The number of partitions is given so that Spark doesn't merge them: spread over the months they grow many times larger.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "customer_id")


def subscription_schedule(paid: DataFrame, term_months: int = DEFAULT_TERM_MONTHS) -> DataFrame:
    """The revenue schedule with the orders of a subscription summed: ``paid_orders`` instead of ``order_id``.

    Sums per customer and month are those of :func:`revenue_schedule`. All months of a customer come from one partition
    of ``paid``, so grouping them by customer needs no further shuffle; only subscriptions cross the network, not their months.
    """
    return over_months(paid, term_months).select(
        "customer_id", "subscription_id", "country", "plan_name", "number_of_licenses", "reporting_month",
        "subscription_start_month", from_cents("instalment").alias("monthly_mrr"), "subscription_month_number", "paid_orders")


ORDER_REVENUE_CTE = """
order_revenue AS (
  SELECT o.order_id, o.subscription_id, s.customer_id, u.country,
         CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
         CAST(date_trunc('month', s.start_date) AS DATE) AS subscription_start_month,
         CAST(date_trunc('month', s.end_date) AS DATE) AS subscription_end_month,
         (o.gross_amount / (1 + o.tax_percentage)) * o.exchange_rate AS net_revenue_eur,
         s.plan_name, s.number_of_licenses,
         ((o.gross_amount / (1 + o.tax_percentage)) * o.exchange_rate) / 12 AS monthly_mrr
  FROM clean_orders o
  LEFT JOIN clean_subscriptions s ON o.subscription_id = s.subscription_id
  LEFT JOIN clean_users u ON s.customer_id = u.user_id)
"""

REVENUE_SCHEDULE_CTE = f"""
revenue_schedule AS (
  SELECT b.customer_id, b.subscription_id, b.order_id, b.country, b.plan_name, b.number_of_licenses,
         CAST(b.subscription_start_month + to_months(CAST(t.n AS INTEGER)) AS DATE) AS reporting_month,
         b.subscription_start_month,
         {r2('b.monthly_mrr')} AS monthly_mrr,
         CAST(t.n AS BIGINT) AS subscription_month_number
  FROM order_revenue b CROSS JOIN range(0, 12) t(n)
  WHERE b.subscription_start_month IS NOT NULL)
"""

SCHEDULE_CTES = ",".join([STAGING_CTES, ORDER_REVENUE_CTE, REVENUE_SCHEDULE_CTE])

ORDER_REVENUE_SQL = with_ctes(STAGING_CTES, ORDER_REVENUE_CTE, select="SELECT * FROM order_revenue")
REVENUE_SCHEDULE_SQL = with_ctes(SCHEDULE_CTES, select="SELECT * FROM revenue_schedule")

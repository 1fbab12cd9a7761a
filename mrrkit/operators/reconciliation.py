"""Where checkouts and their revenue go between landing and the revenue schedule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.money import net_revenue, round2
from mrrkit.operators.revenue import ORDER_REVENUE_CTE
from mrrkit.operators.sqlparts import with_ctes
from mrrkit.operators.staging import CLEAN_ORDER_COLUMNS, STAGING_CTES

STEPS = ["landed", "repeated_rows", "no_subscription", "no_start_date", "no_customer", "repeated_users", "scheduled"]


def revenue_reconciliation(staged_rows: DataFrame, subscriptions: DataFrame, users: DataFrame,
                           order_revenue: DataFrame) -> DataFrame:
    """Seven steps with signed rows and EUR revenue; the first six add up to the last.

    ``staged_rows`` are the staged checkouts before repeated rows are dropped. The losses are worked out from them and the
    dimensions, the last step from ``order_revenue``, so that the balance tests the joins in between. Orders are
    summed per subscription before they meet it: a subscription with many orders is one row in the join.
    """
    value = F.coalesce(net_revenue("gross_amount", "tax_percentage", "exchange_rate"), F.lit(0.0))
    rows = staged_rows.groupBy(*CLEAN_ORDER_COLUMNS).agg(F.count("*").alias("copies")).withColumn("value", value)
    paid = rows.groupBy("subscription_id").agg(
        F.sum("copies").alias("landed"), F.sum(F.col("copies") * F.col("value")).alias("landed_value"),
        F.count("*").alias("orders"), F.sum("value").alias("value"))
    people = users.groupBy("user_id").agg(F.count("*").alias("people")).where("people > 1")
    known = subscriptions.select(F.col("subscription_id").alias("known"), "customer_id", "start_date")
    met = (paid.join(known, F.col("subscription_id") == F.col("known"), "left")
           .join(people, F.col("customer_id") == F.col("user_id"), "left"))

    found, dated, owned = [F.col(c).isNotNull() for c in ("known", "start_date", "customer_id")]
    extra = F.coalesce("people", F.lit(1)) - 1
    factors = {"no_subscription": F.when(~found, -1), "no_start_date": F.when(found & ~dated, -1),
               "no_customer": F.when(found & dated & ~owned, -1), "repeated_users": F.when(found & dated & owned, extra)}
    amounts: dict[str, tuple[Column, Column]] = {
        "landed": (F.col("landed"), F.col("landed_value")),
        "repeated_rows": (F.col("orders") - F.col("landed"), F.col("value") - F.col("landed_value"))}
    amounts |= {name: (F.col("orders") * factor, F.col("value") * factor) for name, factor in factors.items()}
    losses = met.agg(*[F.sum(x).alias(f"{kind}_{name}") for name, both in amounts.items() for kind, x in zip("ne", both)])
    scheduled = order_revenue.where("subscription_start_month is not null and customer_id is not null").agg(
        F.count("*").alias("n_scheduled"), F.sum(F.coalesce("net_revenue_eur", F.lit(0.0))).alias("e_scheduled"))

    def step(number: int, name: str) -> DataFrame:
        return (scheduled if name == "scheduled" else losses).select(
            F.lit(number).cast("long").alias("step"), F.lit(name).alias("label"),
            F.coalesce(f"n_{name}", F.lit(0)).cast("long").alias("rows"),
            (round2(F.coalesce(f"e_{name}", F.lit(0.0))) + F.lit(0.0)).alias("net_revenue_eur"))

    return reduce(DataFrame.unionByName, [step(i, name) for i, name in enumerate(STEPS, 1)])


# Reference SQL at the grain of single orders.
_VALUE = "COALESCE((gross_amount / (1 + tax_percentage)) * exchange_rate, 0)"


def _step(number: int, sign: str, rows: str) -> str:
    return (f"SELECT CAST({number} AS BIGINT) AS step, '{STEPS[number - 1]}' AS label, CAST({sign}count(*) AS BIGINT) AS rows, "
            f"round({sign}COALESCE(sum(v), 0) * 100) / 100 AS net_revenue_eur FROM ({rows})")


REVENUE_RECONCILIATION_SQL = with_ctes(STAGING_CTES, ORDER_REVENUE_CTE, f"""
valued AS (
  SELECT o.*, {_VALUE} AS v, s.subscription_id AS known, s.start_date, s.customer_id
  FROM clean_orders o LEFT JOIN clean_subscriptions s ON o.subscription_id = s.subscription_id),
numbered_users AS (SELECT user_id, row_number() OVER (PARTITION BY user_id) AS n FROM clean_users)
""", select=" UNION ALL ".join([
    _step(1, "", f"SELECT {_VALUE} AS v FROM staged_order_rows"),
    _step(2, "-", f"SELECT {_VALUE} AS v FROM (SELECT * FROM staged_order_rows EXCEPT ALL SELECT * FROM clean_orders)"),
    _step(3, "-", "SELECT v FROM valued WHERE known IS NULL"),
    _step(4, "-", "SELECT v FROM valued WHERE known IS NOT NULL AND start_date IS NULL"),
    _step(5, "-", "SELECT v FROM valued WHERE start_date IS NOT NULL AND customer_id IS NULL"),
    _step(6, "", "SELECT v FROM valued JOIN numbered_users ON customer_id = user_id AND n > 1 WHERE start_date IS NOT NULL"),
    _step(7, "", "SELECT COALESCE(net_revenue_eur, 0) AS v FROM order_revenue "
                 "WHERE subscription_start_month IS NOT NULL AND customer_id IS NOT NULL")]))

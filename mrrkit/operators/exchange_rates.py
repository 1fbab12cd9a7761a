"""Exchange rates for orders that came without one: the last known rate of their currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.money import net_revenue
from mrrkit.operators.sizing import broadcast_if_small
from mrrkit.operators.sqlparts import with_ctes
from mrrkit.operators.staging import CLEAN_ORDER_COLUMNS, CLEAN_ORDERS_CTE


def daily_rates(orders: DataFrame) -> DataFrame:
    """(currency, rate_date, rate): the lower median of the rates above 0 that a currency's orders have on a day.

    The median comes from running counts over the distinct rates of a day, a sort that can spill.
    """
    rated = orders.where("currency is not null and order_date is not null and exchange_rate > 0")
    day = Window.partitionBy("currency", "rate_date")
    rates = rated.groupBy("currency", F.col("order_date").alias("rate_date"), "exchange_rate").agg(F.count(F.lit(1)).alias("n"))
    return (rates.withColumn("whole", F.sum("n").over(day)).withColumn("upto", F.sum("n").over(day.orderBy("exchange_rate")))
            .where("upto * 2 >= whole").groupBy("currency", "rate_date").agg(F.min("exchange_rate").alias("rate")))


def fill_exchange_rates(orders: DataFrame) -> DataFrame:
    """All staged ``orders``; where exchange_rate is null, the rate of the latest day up to the order's date.

    Before a currency's first rate that first one holds. ``rate_date`` is the day that a filled rate comes from and
    ``rate_filled`` marks the rows; orders that have a rate keep it. Without currency, date or any rate nothing is filled.

    Rates are looked up for distinct days, not for orders: however many orders a currency has, its window holds one row for
    each day that has a rate or needs one.
    """
    missing = (orders.where("exchange_rate is null and currency is not null and order_date is not null")
               .select("currency", F.col("order_date").alias("day"), F.lit(None).cast("struct<rate_date:date,rate:double>").alias("known"))
               .distinct())
    known = daily_rates(orders).select("currency", F.col("rate_date").alias("day"), F.struct("rate_date", "rate").alias("known"))
    days = Window.partitionBy("currency").orderBy("day")
    latest = F.last("known", ignorenulls=True).over(days.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    next_one = F.first("known", ignorenulls=True).over(days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    found = (missing.unionByName(known).withColumn("found", F.coalesce(latest, next_one)).where("known is null and found is not null")
             .select("currency", F.col("day").alias("order_date"), "found"))
    rates = broadcast_if_small(found)
    needs = F.col("exchange_rate").isNull()
    joined = orders.join(rates, ["currency", "order_date"], "left")
    own = [F.when(needs, F.col("found.rate")).otherwise(F.col(c)).alias(c) if c == "exchange_rate" else F.col(c)
           for c in CLEAN_ORDER_COLUMNS]
    return joined.select(*own, F.when(needs, F.col("found.rate_date")).alias("rate_date"),
                         (needs & F.col("found").isNotNull()).alias("rate_filled"))


def orders_without_rate(filled: DataFrame) -> DataFrame:
    """The orders that came without a rate, with the rate found for each and the revenue it gives, unrounded."""
    return (filled.where("rate_filled or exchange_rate is null")
            .select("order_id", "order_date", "gross_amount", "currency", "tax_percentage", "rate_date", "exchange_rate",
                    net_revenue("gross_amount", "tax_percentage", "exchange_rate").alias("net_revenue_eur")))


FILL_EXCHANGE_RATES_SQL = with_ctes(CLEAN_ORDERS_CTE, """
daily AS (
  SELECT currency, order_date AS rate_date, quantile_disc(exchange_rate, 0.5) AS rate FROM clean_orders
  WHERE exchange_rate > 0 AND currency IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
missing AS (SELECT row_number() OVER () AS n, * EXCLUDE (exchange_rate) FROM clean_orders WHERE exchange_rate IS NULL),
dated AS (
  SELECT m.n, COALESCE(max(d.rate_date) FILTER (WHERE d.rate_date <= m.order_date), min(d.rate_date)) AS rate_date
  FROM missing m JOIN daily d ON d.currency = m.currency AND m.order_date IS NOT NULL GROUP BY m.n)
""", select="""
SELECT m.order_id, m.order_date, m.gross_amount, m.currency, m.tax_percentage, t.rate_date, d.rate AS exchange_rate,
       m.gross_amount / NULLIF(1 + m.tax_percentage, 0) * d.rate AS net_revenue_eur
FROM missing m LEFT JOIN dated t ON t.n = m.n LEFT JOIN daily d ON d.currency = m.currency AND d.rate_date = t.rate_date
""")

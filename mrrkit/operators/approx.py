"""Approximate dashboard aggregates with stated error bounds.

* Distinct customers use HyperLogLog sketches (``hll_sketch_agg``) with
  2^14 buckets: relative standard error about 0.8 %, so 5 % is more than six
  standard errors, and small groups stay in the sketch's exact list mode.
  Sketches merge, so each partition builds its own before the shuffle.
* Percentiles use ``percentile_approx`` with accuracy 10 000, a rank error of
  at most 1/10 000; groups smaller than the accuracy are kept exactly and give
  the exact lower quantile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.operators.quality import ALL_MODEL_CTES
from mrrkit.operators.sqlparts import with_ctes

HLL_LG_BUCKETS = 14
PERCENTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_active_customers(bridge: DataFrame, lg_buckets: int = HLL_LG_BUCKETS) -> DataFrame:
    """Estimated distinct active customers (closing MRR > 0) per month and country."""
    active = bridge.where(F.col("end_of_period_mrr") > 0)
    return active.groupBy("reporting_month", "country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_buckets)).cast("double").alias(
            "active_customers_estimate"))


def approx_mrr_percentiles(customer_month: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive customer MRR per month."""
    pos = customer_month.where(F.col("mrr") > 0)
    g = pos.groupBy("reporting_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("mrr", list(QUANTILES), accuracy).alias("q"))
    return g.select("reporting_month", "customers", F.col("q")[0].alias("p50_mrr"), F.col("q")[1].alias("p90_mrr"),
                    F.col("q")[2].alias("p99_mrr"))


# Exact versions: the estimates must agree with these within the stated bounds.
APPROX_ACTIVE_CUSTOMERS_SQL = with_ctes(ALL_MODEL_CTES, select="""
SELECT reporting_month, country, CAST(count(DISTINCT customer_id) AS DOUBLE) AS active_customers_estimate
FROM customer_bridge WHERE end_of_period_mrr > 0 GROUP BY 1, 2
""")

APPROX_MRR_PERCENTILES_SQL = with_ctes(ALL_MODEL_CTES, select="""
SELECT reporting_month, count(*) AS customers, quantile_disc(mrr, 0.5) AS p50_mrr, quantile_disc(mrr, 0.9) AS p90_mrr,
       quantile_disc(mrr, 0.99) AS p99_mrr
FROM customer_month_mrr WHERE mrr > 0 GROUP BY 1
""")

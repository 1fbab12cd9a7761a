"""Distinct customers behind any slice of the dashboard, from stored counts.

A customer who pays in twelve months counts once for the year, so counts per month can't be added up. Each month, country
and plan therefore keeps a HyperLogLog sketch for each bridge measure. Sketches of any set of months, countries and plans
merge into the sketch of all their customers, without another look at the bridge. With 2^14 buckets the standard error is
about 0.8 %, and counts up to about a thousand are exact. The stored table grows with months, countries and plans, not with
customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.operators.approx import HLL_LG_BUCKETS
from mrrkit.operators.quality import ALL_MODEL_CTES
from mrrkit.operators.sqlparts import with_ctes

SLICE_LEVELS = ["year", "country", "plan_name"]
COUNTED = {
    "start_customers": "start_of_period_mrr", "new_customers": "new_mrr", "expansion_customers": "expansion_mrr",
    "contraction_customers": "contraction_mrr", "lost_customers": "lost_mrr", "end_customers": "end_of_period_mrr",
}


def customer_sketches(bridge: DataFrame, lg_buckets: int = HLL_LG_BUCKETS) -> DataFrame:
    """One row per month, country and plan of the customer bridge, with a sketch of the customers behind each measure."""
    # Sketches skip empty text, so customers are told apart by a hash of their id.
    customer = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    return bridge.groupBy("reporting_month", "year", "country", "plan_name").agg(*[
        F.hll_sketch_agg(F.when(F.col(measure) != 0, customer), lg_buckets).alias(name) for name, measure in COUNTED.items()])


def count_customers(sketches: DataFrame, *by: str) -> DataFrame:
    """Distinct customers behind each measure over all rows of ``sketches``, or for each value of the columns ``by``.

    Choose months, countries and plans with ``where`` first.
    """
    return sketches.groupBy(*by).agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(name)).cast("double").alias(name) for name in COUNTED])


def slice_customer_counts(sketches: DataFrame) -> DataFrame:
    """The counts of every slice that sets year, country and plan to one value each or leaves them open (null)."""
    # Months merge into years before the rows are multiplied for the eight kinds of slice.
    years = sketches.groupBy(*SLICE_LEVELS).agg(*[F.hll_union_agg(name).alias(name) for name in COUNTED])
    slices = years.cube(*SLICE_LEVELS).agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).cast("double").alias(name) for name in COUNTED],
        *[F.grouping(level).alias(f"{level}_open") for level in SLICE_LEVELS])
    for level in SLICE_LEVELS:
        slices = slices.where((F.col(f"{level}_open") == 1) | F.col(level).isNotNull())
    return slices.select(*SLICE_LEVELS, *COUNTED)


# Exact counts: the estimates must agree with these within the stated bounds.
SLICE_CUSTOMER_COUNTS_SQL = with_ctes(ALL_MODEL_CTES, select=f"""
SELECT year, country, plan_name,
       {", ".join(f"CAST(count(DISTINCT customer_id) FILTER (WHERE {measure} <> 0) AS DOUBLE) AS {name}"
                  for name, measure in COUNTED.items())}
FROM customer_bridge GROUP BY CUBE (year, country, plan_name) HAVING count(*) > 0
""")

"""Restatement: how rows that land after a cutoff change the published monthly bridge.

Bridge A is built from the checkouts loaded before the cutoff, bridge B from
all checkouts; both share the dimension tables. The report keeps the months
whose figures moved, with the number of late rows paid in each month.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.functions.dates import month_start, utc_date
from mrrkit.functions.money import cents, from_cents
from mrrkit.operators.marts import BRIDGE_CTES, BRIDGE_MEASURES
from mrrkit.operators.sqlparts import with_ctes
from mrrkit.plans.models import RevenueModels
from mrrkit.sources.raw import RawSources

DEFAULT_CUTOFF = "2025-06-30T00:00:00"


def utc_instant(text: str) -> dt.datetime:
    """An ISO timestamp read as UTC."""
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def bridge_restatement(sources: RawSources, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Months whose bridge changes once rows loaded at or after ``cutoff`` are included."""
    t = F.lit(utc_instant(cutoff))
    checkouts = sources.checkouts
    before = RevenueModels(sources.replace(checkouts=checkouts.where(F.col("loaded_at") < t))).monthly_bridge
    after = RevenueModels(sources).monthly_bridge
    a = before.select("reporting_month", *[cents(m).alias(f"a_{m}") for m in BRIDGE_MEASURES])
    b = after.select("reporting_month", *[cents(m).alias(f"b_{m}") for m in BRIDGE_MEASURES])
    j = a.join(b, "reporting_month", "full")
    changed = F.lit(False)
    for m in BRIDGE_MEASURES:
        changed = changed | ~F.col(f"a_{m}").eqNullSafe(F.col(f"b_{m}"))
    late = (checkouts.where(F.col("loaded_at") >= t)
            .select(month_start(utc_date("order_date", checkouts.schema["order_date"].dataType)).alias("reporting_month"))
            .groupBy("reporting_month").agg(F.count(F.lit(1)).alias("late_rows")))
    x = j.where(changed).join(late, "reporting_month", "left")

    def delta(m: str):
        return from_cents(F.coalesce(F.col(f"b_{m}"), F.lit(0)) - F.coalesce(F.col(f"a_{m}"), F.lit(0)))

    return x.select(
        "reporting_month", from_cents("a_end_of_period_mrr").alias("before_end_mrr"),
        from_cents("b_end_of_period_mrr").alias("after_end_mrr"),
        delta("new_mrr").alias("delta_new"), delta("expansion_mrr").alias("delta_expansion"),
        delta("contraction_mrr").alias("delta_contraction"), delta("lost_mrr").alias("delta_lost"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"))


def late_row_restatement(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Bridge restatement over the raw tables under ``source_dir``."""
    return bridge_restatement(RawSources.load(spark, source_dir), cutoff)


def _prefixed_chain(prefix: str, source_filter: str) -> str:
    """The bridge chain with every table name prefixed and checkouts filtered."""
    names = re.findall(r"(?m)^\s*([a-z_]+) AS \(", BRIDGE_CTES)
    chain = BRIDGE_CTES
    for name in sorted(set(names), key=len, reverse=True):
        chain = re.sub(rf"\b{name}\b", f"{prefix}{name}", chain)
    chain = re.sub(r"\bcheckouts\b", f"{prefix}checkouts", chain)
    return f"{prefix}checkouts AS (SELECT * FROM checkouts WHERE {source_filter}),\n{chain}"


_CUTOFF_SQL = "TIMESTAMPTZ '2025-06-30 00:00:00+00'"

LATE_ROW_RESTATEMENT_SQL = with_ctes(
    _prefixed_chain("a_", f"loaded_at < {_CUTOFF_SQL}"), _prefixed_chain("b_", "true"), select=f"""
SELECT COALESCE(a.reporting_month, b.reporting_month) AS reporting_month, a.end_of_period_mrr AS before_end_mrr,
       b.end_of_period_mrr AS after_end_mrr,
       round((COALESCE(b.new_mrr, 0) - COALESCE(a.new_mrr, 0)) * 100) / 100 AS delta_new,
       round((COALESCE(b.expansion_mrr, 0) - COALESCE(a.expansion_mrr, 0)) * 100) / 100 AS delta_expansion,
       round((COALESCE(b.contraction_mrr, 0) - COALESCE(a.contraction_mrr, 0)) * 100) / 100 AS delta_contraction,
       round((COALESCE(b.lost_mrr, 0) - COALESCE(a.lost_mrr, 0)) * 100) / 100 AS delta_lost,
       COALESCE((SELECT count(*) FROM checkouts c WHERE c.loaded_at >= {_CUTOFF_SQL}
                 AND date_trunc('month', (DATE '1970-01-01' + CAST(floor(epoch_us(c.order_date) / 86400000000.0) AS INTEGER)))
                     = COALESCE(a.reporting_month, b.reporting_month)), 0) AS late_rows
FROM a_monthly_bridge a FULL JOIN b_monthly_bridge b ON a.reporting_month = b.reporting_month
WHERE a.reporting_month IS NULL OR b.reporting_month IS NULL
   OR a.start_of_period_mrr <> b.start_of_period_mrr OR a.new_mrr <> b.new_mrr
   OR a.expansion_mrr <> b.expansion_mrr OR a.contraction_mrr <> b.contraction_mrr
   OR a.lost_mrr <> b.lost_mrr OR a.end_of_period_mrr <> b.end_of_period_mrr
""")

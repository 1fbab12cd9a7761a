"""Jobs that store tables: the bridge job, the cohort job, the full mart refresh and exports.

Every job writes with full refresh (overwrite) and then reads its stored
tables back, so later steps start from stored data rather than from the raw
lineage: a lost executor recomputes from the last stored table. Stored tables
go under ``output_dir``; by default a folder per job and input inside the
cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.operators import cohorts, exchange_rates, marts, revenue, slice_counts
from mrrkit.operators.cohorts import COHORT_RETENTION_SQL
from mrrkit.operators.marts import MONTHLY_BRIDGE_SQL
from mrrkit.operators.quality import ALL_MODEL_CTES
from mrrkit.operators.sqlparts import with_ctes
from mrrkit.plans.models import RevenueModels
from mrrkit.session import shared_dir
from mrrkit.sources import csvio
from mrrkit.sources.raw import RawSources
from mrrkit.sources.tables import read_table, write_table

TABLE_ORDER = ["revenue_schedule", "mrr_movements", "segment_retention", "monthly_bridge", "customer_bridge",
               "cohort_retention", "cohort_report"]


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder for one job over one input that later applications find again, inside the configured shared folder.

    Spark puts each application's checkpoints in a folder of their own, so only the configured one stays the same.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir") or shared_dir(spark)
    return f"{base.rstrip('/')}/mrrkit/{job}/{tag}"


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    return read_table(spark, write_table(df, path))


def _stored_schedule(spark: SparkSession, sources: RawSources, out: str) -> RevenueModels:
    built = RevenueModels(sources)
    schedule = _store(spark, built.schedule, f"{out}/revenue_schedule")
    return RevenueModels(sources, schedule=schedule, paid_subscriptions=revenue.scheduled_subscriptions(schedule))


def build_mrr_movements(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw sources to stored schedule, movements, monthly bridge and customer bridge; returns the monthly bridge."""
    out = output_dir or job_dir(spark, "build_mrr_movements", source_dir)
    models = _stored_schedule(spark, RawSources.load(spark, source_dir), out)
    movements = _store(spark, models.movements, f"{out}/mrr_movements")
    bridge = _store(spark, marts.monthly_bridge(movements), f"{out}/monthly_bridge")
    _store(spark, marts.customer_bridge(movements), f"{out}/customer_bridge")
    return bridge


def build_cohort_retention(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw sources to stored schedule, segment retention, cohort summary and cohort report; returns the summary."""
    out = output_dir or job_dir(spark, "build_cohort_retention", source_dir)
    models = _stored_schedule(spark, RawSources.load(spark, source_dir), out)
    segments = _store(spark, models.segments, f"{out}/segment_retention")
    summary = _store(spark, cohorts.cohort_retention(segments), f"{out}/cohort_retention")
    _store(spark, cohorts.cohort_report(segments), f"{out}/cohort_report")
    return summary


def refresh_all_marts(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the schedule once and from it all seven stored tables; returns each table's row count."""
    out = output_dir or job_dir(spark, "refresh_all_marts", source_dir)
    models = _stored_schedule(spark, RawSources.load(spark, source_dir), out)
    movements = _store(spark, models.movements, f"{out}/mrr_movements")
    segments = _store(spark, models.segments, f"{out}/segment_retention")
    _store(spark, marts.monthly_bridge(movements), f"{out}/monthly_bridge")
    _store(spark, marts.customer_bridge(movements), f"{out}/customer_bridge")
    _store(spark, cohorts.cohort_retention(segments), f"{out}/cohort_retention")
    _store(spark, cohorts.cohort_report(segments), f"{out}/cohort_report")
    counts = [read_table(spark, f"{out}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in TABLE_ORDER]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def slice_customer_counts(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store customer sketches per month, country and plan; returns the distinct customers of every slice from them."""
    out = output_dir or job_dir(spark, "slice_customer_counts", source_dir)
    sketches = slice_counts.customer_sketches(RevenueModels.load(spark, source_dir).customer_bridge)
    return slice_counts.slice_customer_counts(_store(spark, sketches, f"{out}/customer_sketches"))


def fill_exchange_rates(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store all staged orders with missing exchange rates filled; returns the orders that came without one."""
    out = output_dir or job_dir(spark, "fill_exchange_rates", source_dir)
    filled = exchange_rates.fill_exchange_rates(RevenueModels.load(spark, source_dir).orders)
    return exchange_rates.orders_without_rate(_store(spark, filled, f"{out}/filled_orders"))


MOVEMENTS_EXPORT_COLUMNS = ["reporting_month", "start_of_period_mrr", "new_mrr", "expansion_mrr", "contraction_mrr",
                            "lost_mrr", "end_of_period_mrr"]
COHORTS_EXPORT_COLUMNS = ["cohort_month", "month_number", "retained_mrr", "retention_percentage"]


def export_movements(bridge: DataFrame, path: str) -> str:
    """Write the monthly bridge as CSV for spreadsheets, one line per month in month order."""
    return csvio.export_csv(bridge.select(*MOVEMENTS_EXPORT_COLUMNS), path, ["reporting_month"])


def export_cohorts(summary: DataFrame, path: str) -> str:
    """Write the cohort summary as CSV for spreadsheets, ordered by cohort and age."""
    return csvio.export_csv(summary.select(*COHORTS_EXPORT_COLUMNS), path, ["cohort_month", "month_number"])


def export_movements_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the monthly bridge to CSV and return the written lines as text."""
    out = output_dir or job_dir(spark, "export_movements_csv", source_dir)
    export_movements(RevenueModels.load(spark, source_dir).monthly_bridge, f"{out}/movements_csv")
    return csvio.read_text_csv(spark, f"{out}/movements_csv", MOVEMENTS_EXPORT_COLUMNS)


def export_cohorts_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the cohort summary to CSV and return the written lines as text."""
    out = output_dir or job_dir(spark, "export_cohorts_csv", source_dir)
    export_cohorts(RevenueModels.load(spark, source_dir).cohort_retention, f"{out}/cohorts_csv")
    return csvio.read_text_csv(spark, f"{out}/cohorts_csv", COHORTS_EXPORT_COLUMNS)


# Reference SQL for the jobs' results.
def _text(expr: str) -> str:
    return f"regexp_replace(CAST(CAST({expr} AS DECIMAL(38,2)) AS VARCHAR), '\\.?0+$', '')"


BUILD_MRR_MOVEMENTS_SQL = MONTHLY_BRIDGE_SQL
BUILD_COHORT_RETENTION_SQL = COHORT_RETENTION_SQL

REFRESH_ALL_MARTS_SQL = with_ctes(ALL_MODEL_CTES, select="""
SELECT 'revenue_schedule' AS table_name, count(*) AS row_count FROM revenue_schedule
UNION ALL SELECT 'mrr_movements', count(*) FROM mrr_movements
UNION ALL SELECT 'segment_retention', count(*) FROM segment_retention
UNION ALL SELECT 'monthly_bridge', count(*) FROM monthly_bridge
UNION ALL SELECT 'customer_bridge', count(*) FROM customer_bridge
UNION ALL SELECT 'cohort_retention', count(*) FROM cohort_retention
UNION ALL SELECT 'cohort_report', count(*) FROM cohort_report
""")

EXPORT_MOVEMENTS_CSV_SQL = with_ctes(ALL_MODEL_CTES, select=f"""
SELECT strftime(reporting_month, '%d-%m-%Y') AS reporting_month,
       {_text('start_of_period_mrr')} AS start_of_period_mrr, {_text('new_mrr')} AS new_mrr,
       {_text('expansion_mrr')} AS expansion_mrr, {_text('contraction_mrr')} AS contraction_mrr,
       {_text('lost_mrr')} AS lost_mrr, {_text('end_of_period_mrr')} AS end_of_period_mrr
FROM monthly_bridge
""")

EXPORT_COHORTS_CSV_SQL = with_ctes(ALL_MODEL_CTES, select=f"""
SELECT strftime(cohort_month, '%d-%m-%Y') AS cohort_month, CAST(month_number AS VARCHAR) AS month_number,
       {_text('retained_mrr')} AS retained_mrr, {_text('retention_percentage')} AS retention_percentage
FROM cohort_retention
""")

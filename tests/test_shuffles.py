"""What jobs move between tasks: plans and stored files, on small tables made up for the tests."""

from __future__ import annotations

import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from mrrkit.operators import insights, movements, revenue
from mrrkit.plans import catalog, restatement
from mrrkit.plans.models import RevenueModels
from mrrkit.sources.tables import write_partitions
from mrrkit.streaming.jobs import landing_stream, stream_clean_orders
from tests.compare import diff, spark_rows
from tests.conftest import data_dir
from tests.scenario import scenario


def _customer_shuffles_of_months(df) -> list[str]:
    """Shuffles by customer that move rows already spread over their months."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    depth = [len(re.match(r"[\s:+\-]*", line).group()) for line in lines]
    found = []
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(customer_id" in line:
            below = []
            for j in range(i + 1, len(lines)):
                if depth[j] <= depth[i] or "Exchange hashpartitioning(customer_id" in lines[j]:
                    break
                below.append(lines[j])
            if any("Generate explode" in x for x in below):
                found.append(line)
    return found


@pytest.mark.parametrize("model", ["customer_month", "customer_cohorts", "movements", "segments"])
def test_months_of_a_customer_are_not_shuffled(spark, model):
    assert not _customer_shuffles_of_months(getattr(RevenueModels(scenario(spark)), model))


@pytest.mark.parametrize("query", [
    "movement_drilldown",
    "cohort_customer_counts",
    "churn_by_term_age",
    "plan_label_mismatch",
    "customer_survival",
    "expansion_drivers",
    "customer_lifetime",
    "reactivations",
    "cohort_calendar_reconciliation",
    "cumulative_cohort_revenue",
    "mrr_movements_row_grain",
])
def test_queries_do_not_shuffle_months_by_customer(spark, query):
    assert not _customer_shuffles_of_months(getattr(catalog, query)(spark, data_dir("sf0.001")))


def test_summed_subscriptions_give_the_same_customer_months(spark):
    models = RevenueModels(scenario(spark))
    assert not diff(spark_rows(models.customer_month), spark_rows(movements.customer_month_mrr(models.schedule)))
    again = revenue.subscription_schedule(revenue.scheduled_subscriptions(models.schedule))
    assert not diff(spark_rows(models.customer_month), spark_rows(movements.customer_month_mrr(again)))


def test_forecast_reads_a_stored_bridge(spark):
    plan = catalog.mrr_forecast(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "checkouts" not in plan and "Window" not in plan


def test_segments_are_counted_without_spreading_orders(spark):
    plan = insights.segment_mrr_by_month(RevenueModels(scenario(spark)).schedule)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def test_partitioned_write_gathers_rows_of_a_folder(spark, tmp_root):
    rows = spark.range(400).select((F.col("id") % 4).alias("home"), "id").repartition(20)
    path = os.path.join(tmp_root, "gathered")
    write_partitions(rows, path, ["home"], gather=["home"])
    assert len(glob.glob(f"{path}/home=*/*.parquet")) == 4
    assert spark.read.parquet(path).count() == 400


def test_a_landing_of_many_files_is_one_batch(spark, tmp_root):
    landing, out = os.path.join(tmp_root, "many_files"), os.path.join(tmp_root, "many_files_out")
    scenario(spark).checkouts.repartition(6).write.parquet(landing)
    assert landing_stream(spark, landing).isStreaming
    assert stream_clean_orders(spark, landing, out).count() == 10
    assert len(glob.glob(f"{out}/staged_orders_checkpoint/commits/[0-9]*")) == 1


def test_restatement_does_not_shuffle_months_by_customer(spark):
    assert not _customer_shuffles_of_months(restatement.late_row_restatement(spark, data_dir("sf0.001")))

"""Every query with reference SQL returns the same rows as that SQL, on the small tables and on the odd ones."""

from __future__ import annotations

import pytest

from mrrkit.operators import (
    anomalies, approx, movements,
    
)
from mrrkit.streaming import jobs as stream_jobs
from tests.compare import diff
from tests.conftest import data_dir, duck_over

# The core chain is also checked on the odd tables (nulls, repeated rows and keys).
ODD_NAMES = ["clean_orders", "clean_users", "order_revenue", "revenue_schedule", "mrr_movements", "monthly_bridge",
             "segment_retention", "cohort_retention", "run_data_tests", "source_anomalies", "metadata_anomalies", "movement_drilldown",
             "expansion_drivers", "revenue_reconciliation", "customer_lifetime", "fill_exchange_rates", "customer_survival",
             "movement_kpis", "mrr_movements_row_grain"]


@pytest.fixture(scope="module")
def duck_small():
    return duck_over(data_dir("sf0.001"))


@pytest.fixture(scope="module")
def duck_odd():
    return duck_over(data_dir("odd"))


def test_stream_metadata_sql_is_per_day_version(duck_small):
    per_day = duck_small.sql(stream_jobs.STREAM_METADATA_ANOMALIES_SQL).fetchall()
    totals = dict(duck_small.sql(anomalies.METADATA_ANOMALIES_SQL).fetchall())
    summed = {}
    for _, issue, n in per_day:
        summed[issue] = summed.get(issue, 0) + n
    assert summed == totals

"""Forecast, churn model and approximate aggregates: checked against brute force and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from mrrkit.operators import approx, forecast, revenue
from mrrkit.plans.models import RevenueModels
from tests.conftest import data_dir


def _schedule_with_churn(spark):
    """Made-up customers whose renewal depends on their plan: starters mostly leave, pros mostly stay."""
    random.seed(7)
    rows = []
    for i in range(400):
        plan = "starter" if i % 2 else "pro"
        start_year = 2022 + (i % 3)
        start = dt.date(start_year, 1 + i % 12, 1)
        years = 1
        while years < 4 and random.random() < (0.15 if plan == "starter" else 0.9):
            years += 1
        for y in range(years):
            s = dt.date(start.year + y, start.month, 1)
            for n in range(12):
                m = dt.date(s.year + (s.month - 1 + n) // 12, (s.month - 1 + n) % 12 + 1, 1)
                rows.append((f"c{i}", f"s{i}_{y}", f"o{i}_{y}", "X", plan, 1, m, s, 10.0, n))
    return spark.createDataFrame(rows, revenue.SCHEDULE_DDL)


def test_churn_model_beats_chance_on_held_out_outcomes(spark):
    schedule = _schedule_with_churn(spark)
    models = RevenueModels(None, schedule=schedule)
    examples = forecast.renewal_examples(schedule, models.customer_month, models.customer_cohorts)
    assert forecast.holdout_auc(examples, holdout_months=12) > 0.75


def test_forecast_follows_year_over_year_factor(spark):
    models = RevenueModels.load(spark, data_dir("sf0.001"))
    fc = forecast.mrr_forecast(models.monthly_bridge).collect()
    bridge = {r["reporting_month"]: r["end_of_period_mrr"] for r in models.monthly_bridge.collect()}
    assert fc
    g = fc[0]["yoy_factor"]
    for r in fc:
        if r["years_ahead"] == 1:
            m = r["reporting_month"]
            base = dt.date(m.year - 1, m.month, 1)
            assert abs(r["forecast_end_mrr"] - round(bridge.get(base, 0) * g, 2)) < 0.011


def test_approx_counts_stay_within_bounds(spark):
    random.seed(3)
    data = [(dt.date(2024, 1 + g % 12, 1), f"k{g % 5}", f"c{random.randrange(10 ** 6)}", 1.0)
            for g in range(30000)]
    bridge = spark.createDataFrame(data, "reporting_month date, country string, customer_id string, "
                                         "end_of_period_mrr double")
    est = {(r[0], r[1]): r[2] for r in approx.approx_active_customers(bridge).collect()}
    exact = {(r[0], r[1]): r[2] for r in bridge.groupBy("reporting_month", "country")
             .agg(F.count_distinct("customer_id")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 0) if n > 100 else est[k] == n


def test_approx_percentiles_stay_within_rank_bound(spark):
    random.seed(5)
    # Made-up customer months: one large month and one small month.
    big = [(dt.date(2024, 1, 1), f"c{i}", float(random.randint(1, 50_000)) / 100) for i in range(40_000)]
    small = [(dt.date(2024, 2, 1), f"c{i}", float(v)) for i, v in enumerate([5, 1, 9, 3, 7, 2, 8])]
    cm = spark.createDataFrame(big + small, "reporting_month date, customer_id string, mrr double")
    got = {r["reporting_month"]: r for r in approx.approx_mrr_percentiles(cm).collect()}
    for month, rows in ((dt.date(2024, 1, 1), big), (dt.date(2024, 2, 1), small)):
        values = sorted(v for _, _, v in rows)
        n = len(values)
        assert got[month]["customers"] == n
        for q, col in ((0.5, "p50_mrr"), (0.9, "p90_mrr"), (0.99, "p99_mrr")):
            v = got[month][col]
            lo = sum(1 for x in values if x < v) / n
            hi = sum(1 for x in values if x <= v) / n
            assert lo - 0.01 <= q <= hi + 0.01
            if n <= 100:
                assert v == values[math.ceil(q * n) - 1]

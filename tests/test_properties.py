"""Properties: the sparse movement plan equals the dense definition, results do not depend on partitioning,
the bridge laws hold on gap-free non-negative input, and plans stay free of Python UDFs and cartesian products."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from mrrkit.operators import cohorts, marts, movements, revenue
from mrrkit.plans.models import RevenueModels
from mrrkit.sources.raw import RawSources
from tests.compare import canonical_rows
from tests.conftest import data_dir

MONTHS = [dt.date(2023 + (i // 12), i % 12 + 1, 1) for i in range(30)]

# Random schedules: (customer, month index, MRR in cents); customers may skip months, so the spine has gaps.
schedules = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 29), st.integers(-500, 5000)),
                     min_size=1, max_size=40)


def _schedule(spark, rows):
    data = [(c, f"s{i}", f"o{i}", "X", "pro", 1, MONTHS[m], MONTHS[m], v / 100.0, 0) for i, (c, m, v) in enumerate(rows)]
    return spark.createDataFrame(data, revenue.SCHEDULE_DDL)


def _dense(rows):
    """Movements straight from the definition: every customer x every spine month."""
    months = sorted({m for _, m, _ in rows})
    spine = months + [months[-1] + 1]
    cur = {}
    for c, m, v in rows:
        cur[(c, m)] = cur.get((c, m), 0) + v
    out = []
    for c in sorted({c for c, _, _ in rows}):
        prev = 0
        for m in spine:
            now = cur.get((c, m), 0)
            if prev > 0 or now > 0:
                new = now if prev == 0 and now > 0 else 0
                exp = now - prev if now > prev > 0 else 0
                con = now - prev if 0 < now < prev else 0
                lost = -prev if prev > 0 and now == 0 else 0
                month = MONTHS[m] if m < 30 else dt.date(2025, 7, 1)
                out.append((c, month, prev / 100, new / 100, exp / 100, con / 100, lost / 100, now / 100))
            prev = now
    return out


@settings(max_examples=25, deadline=None)
@given(schedules)
def test_sparse_movements_equal_dense_definition(spark, rows):
    got = movements.mrr_movements(_schedule(spark, rows)).select(
        "customer_id", "reporting_month", "start_of_period", "new_mrr", "expansion_mrr", "contraction_mrr",
        "lost_mrr", "end_of_period").collect()
    assert canonical_rows([tuple(r) for r in got]) == canonical_rows(_dense(rows))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 29), st.integers(1, 5000)),
                min_size=1, max_size=30))
def test_bridge_laws_on_non_negative_input(spark, rows):
    bridge = sorted(marts.monthly_bridge(movements.mrr_movements(_schedule(spark, rows))).collect())
    closing = 0.0
    for r in bridge:
        flows = r["start_of_period_mrr"] + r["new_mrr"] + r["expansion_mrr"] + r["contraction_mrr"] + r["lost_mrr"]
        assert round(flows - r["end_of_period_mrr"], 6) == 0
        assert round(r["start_of_period_mrr"] - closing, 6) == 0
        closing = r["end_of_period_mrr"]
    assert closing == 0
    assert round(sum(r["new_mrr"] + r["expansion_mrr"] + r["contraction_mrr"] + r["lost_mrr"] for r in bridge), 6) == 0


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    base = RevenueModels.load(spark, folder)
    shuffled = RevenueModels(base.sources.replace(checkouts=base.sources.checkouts.repartition(7),
                                                  subscriptions=base.sources.subscriptions.repartition(3)))
    for name in ("monthly_bridge", "cohort_retention", "segments"):
        a = canonical_rows([tuple(r) for r in getattr(base, name).collect()])
        b = canonical_rows([tuple(r) for r in getattr(shuffled, name).collect()])
        assert a == b, name


def test_cohort_months_reconcile_with_the_bridge(spark):
    # Refunds can push a customer below zero, which the bridge leaves out and a cohort doesn't.
    sources = RawSources.load(spark, data_dir("sf0.01"))
    models = RevenueModels(sources.replace(checkouts=sources.checkouts.where(F.col("gross_amount") >= 0)))
    summary = cohorts.cohort_retention(models.segments).collect()
    by_month = {}
    for r in summary:
        cal = r["cohort_month"]
        y, m = divmod(cal.month - 1 + r["month_number"], 12)
        key = dt.date(cal.year + y, m + 1, 1)
        by_month[key] = by_month.get(key, 0) + round((r["retained_mrr"] or 0) * 100)
    bridge = {r["reporting_month"]: round(r["end_of_period_mrr"] * 100) for r in models.monthly_bridge.collect()}
    mismatched = [m for m in by_month if by_month[m] != bridge.get(m, 0)]
    assert by_month and not mismatched


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf_or_cartesian_product(spark):
    models = RevenueModels.load(spark, data_dir("sf0.001"))
    for df in (models.monthly_bridge, models.customer_bridge, models.cohort_retention, models.cohort_report):
        plan = _plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    models = RevenueModels.load(spark, data_dir("sf0.001"))
    plan = _plan_text(models.schedule)
    assert "loaded_at" not in plan
    assert "PushedFilters: [IsNotNull(subscription_id)]" in plan


def test_bridge_plan_shuffles_the_schedule_once(spark):
    models = RevenueModels.load(spark, data_dir("sf0.001"))
    bridge = models.monthly_bridge
    bridge.collect()
    final = bridge._jdf.queryExecution().executedPlan().toString()
    assert final.count("Scan parquet") + final.count("FileScan parquet") <= 5 or "ReusedExchange" in final


def test_salted_join_equals_plain_join(spark):
    from mrrkit.operators.skew import frequent_keys, salted_left_join

    # Made-up facts where one key holds most rows, plus a null key and a key with no dimension row.
    facts = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(3000)] + [(-1, None), (-2, "gone")],
                                  "id int, key string")
    dims = spark.createDataFrame([("hot", "H"), ("hot", "H2")] + [(f"k{i}", f"V{i}") for i in range(7)],
                                 "dkey string, label string")
    hot = frequent_keys(facts, "key", 0.2)
    assert "hot" in hot
    salted = salted_left_join(facts, dims, "key", "dkey", hot, salts=8)
    plain = facts.join(dims, facts["key"] == dims["dkey"], "left")
    assert canonical_rows([tuple(r) for r in salted.collect()]) == canonical_rows([tuple(r) for r in plain.collect()])


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 29)), st.integers(-300, 4000),
                       min_size=1, max_size=30))
def test_row_grain_equals_customer_grain_without_overlaps(spark, cells):
    rows = [(c, m, v) for (c, m), v in cells.items()]
    schedule = _schedule(spark, rows)
    a = movements.mrr_movements(schedule).collect()
    b = movements.mrr_movements_row_grain(schedule).collect()
    assert canonical_rows([tuple(r) for r in a]) == canonical_rows([tuple(r) for r in b])

"""Explanations of movements and the revenue balance, on the hand-checked scenario and on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mrrkit.operators.drivers import expansion_drivers, movement_drilldown
from mrrkit.operators.reconciliation import revenue_reconciliation
from mrrkit.operators.retention import customer_lifetime
from mrrkit.operators.staging import stage_order_rows
from mrrkit.plans import catalog
from mrrkit.plans.models import RevenueModels
from tests.conftest import data_dir
from tests.scenario import scenario


@pytest.fixture(scope="module")
def models(spark):
    return RevenueModels(scenario(spark))


def test_drilldown_names_the_subscriptions(models):
    found = movement_drilldown(models.movements, models.schedule, models.spine).where("customer_id = 'u1'")
    rows = {(str(r.reporting_month), r.subscription_id): (r.movement, r.before_mrr, r.after_mrr, r.change) for r in found.collect()}
    assert rows == {("2023-01-01", "s1"): ("new", 0.0, 10.0, 10.0), ("2024-01-01", "s1"): ("expansion", 10.0, 0.0, -10.0),
                    ("2024-01-01", "s2"): ("expansion", 0.0, 20.0, 20.0), ("2025-01-01", "s2"): ("lost", 20.0, 0.0, -20.0)}


def test_drilldown_adds_up_to_each_movement(spark):
    folder = data_dir("odd")
    keys = ["customer_id", "reporting_month"]
    moved = catalog.mrr_movements(spark, folder).select(
        *keys, F.round(F.col("end_of_period") - F.col("start_of_period"), 2).alias("moved"))
    changes = catalog.movement_drilldown(spark, folder).groupBy(*keys).agg(F.round(F.sum("change"), 2).alias("change"))
    apart = moved.join(changes, keys, "full").where(F.abs(F.coalesce("moved", F.lit(0)) - F.coalesce("change", F.lit(0))) > 0.001)
    assert apart.count() == 0


def test_expansion_is_split_into_seats_and_rate(models):
    found = {str(r.reporting_month): r for r in expansion_drivers(models.schedule, models.spine).collect()}
    # u1 renews one seat at twice the price, u2 one seat at half the price.
    january = found["2024-01-01"]
    assert (january.changed_customers, january.seat_effect, january.other_effect) == (2, 0.0, 0.0)
    assert january.rate_effect == january.net_expansion == pytest.approx(10.0 - 15.0)


def test_effects_add_up_to_the_bridge(spark):
    folder = data_dir("odd")
    bridge = {r.reporting_month: r.expansion_mrr + r.contraction_mrr for r in catalog.monthly_bridge(spark, folder).collect()}
    for r in catalog.expansion_drivers(spark, folder).collect():
        assert r.net_expansion == pytest.approx(bridge.pop(r.reporting_month), abs=0.001)
        assert r.seat_effect + r.rate_effect + r.other_effect == pytest.approx(r.net_expansion, abs=0.02)
    assert not any(bridge.values())


def test_reconciliation_counts_each_loss_once(spark):
    sources = scenario(spark)
    again = sources.app_users.where("user_id = 'u1'")
    m = RevenueModels(sources.replace(app_users=sources.app_users.unionByName(again)))
    found = revenue_reconciliation(stage_order_rows(sources.checkouts), m.subscriptions, m.users, m.order_revenue).orderBy("step")
    rows = [(r.label, r.rows, r.net_revenue_eur) for r in found.collect()]
    assert rows[1:6] == [("repeated_rows", -1, -120.0), ("no_subscription", -1, -120.0), ("no_start_date", -1, -120.0),
                         ("no_customer", 0, 0.0), ("repeated_users", 2, 360.0)]
    assert sum(r[1] for r in rows[:6]) == rows[6][1] == 10
    assert sum(r[2] for r in rows[:6]) == pytest.approx(rows[6][2], abs=0.05)


def test_customers_with_mrr_in_the_last_paid_month_are_active(models):
    active = {r.customer_id: r.active_at_end for r in customer_lifetime(models.customer_month, models.spine).collect()}
    # The contract of u4 runs until May 2025, the others end before.
    assert active == {"u1": False, "u2": False, "u3": False, "u4": True}

"""Known answers on the hand-checked scenario and on single-rule edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mrrkit.operators import anomalies, insights, marts, movements, reports, revenue, staging
from mrrkit.plans.models import RevenueModels
from mrrkit.sources.schemas import CHECKOUTS_SCHEMA
from tests.scenario import scenario


@pytest.fixture(scope="module")
def models(spark):
    return RevenueModels(scenario(spark))


def month(text: str) -> dt.date:
    return dt.date.fromisoformat(text + "-01")


def test_row_counts(models):
    assert models.sources.checkouts.count() == 11
    assert models.orders.count() == 10
    assert models.order_revenue.count() == 10
    assert models.schedule.count() == 96
    assert set(models.schedule.groupBy("order_id").count().select("count").distinct().toPandas()["count"]) == {12}


def test_monthly_bridge(models):
    rows = {r["reporting_month"]: r for r in models.monthly_bridge.collect()}
    assert len(rows) == 30
    assert min(rows) == month("2023-01") and max(rows) == month("2025-06")
    expected = {
        "2023-01": (0, 40, 0, 0, 0, 40), "2023-02": (40, 5, 0, 0, 0, 45), "2023-07": (45, 60, 0, 0, 0, 105),
        "2024-01": (105, 0, 10, -15, 0, 100), "2024-02": (100, 0, 0, 0, -5, 95), "2024-05": (95, 8, 0, 0, 0, 103),
        "2024-06": (103, 0, 60, 0, 0, 163), "2024-07": (163, 0, 0, -60, 0, 103), "2025-01": (103, 0, 0, 0, -35, 68),
        "2025-05": (68, 0, 0, 0, -8, 60), "2025-06": (60, 0, 0, 0, -60, 0),
    }
    for m, values in expected.items():
        assert tuple(rows[month(m)][c] for c in marts.BRIDGE_MEASURES) == values, m
    quiet = [r for m, r in rows.items() if m.strftime("%Y-%m") not in expected]
    assert all(r["new_mrr"] == r["expansion_mrr"] == r["contraction_mrr"] == r["lost_mrr"] == 0 for r in quiet)


def test_row_grain_shows_the_overlap_break(models):
    bridge = {r["reporting_month"]: r for r in marts.monthly_bridge(models.movements_row_grain).collect()}
    assert (bridge[month("2024-06")]["start_of_period_mrr"], bridge[month("2024-06")]["end_of_period_mrr"]) == (163, 163)
    assert (bridge[month("2024-07")]["start_of_period_mrr"], bridge[month("2024-07")]["end_of_period_mrr"]) == (103, 103)
    assert bridge[month("2024-06")]["expansion_mrr"] == 0


def test_cohort_summary(models):
    rows = {(r["cohort_month"], r["month_number"]): r for r in models.cohort_retention.collect()}
    assert len(rows) == 71
    def at(c, a):
        r = rows[(month(c), a)]
        return r["retained_mrr"], r["retention_percentage"]
    assert at("2023-01", 0) == (40, 100) and at("2023-01", 11) == (40, 100)
    assert at("2023-01", 12) == (35, 87.5) and at("2023-01", 23) == (35, 87.5)
    assert at("2023-02", 0) == (5, 100) and (month("2023-02"), 12) not in rows
    assert at("2023-02", 15) == (8, 160)
    assert at("2023-07", 11) == (120, 200) and at("2023-07", 12) == (60, 100)


def test_labels_and_segments(models):
    u3 = models.movements.where("customer_id = 'u3'").select("last_plan_name").distinct().collect()
    assert [r[0] for r in u3] == ["starter"]
    seg = models.segments.where("cohort_month = DATE'2023-01-01' AND country = 'USA' AND plan_name = 'starter'")
    first = seg.orderBy("month_number").first()
    assert first["month_number"] == 12 and first["retention_percentage"] == 100
    assert models.customer_bridge.where("customer_id = 'u4'").select("country").distinct().first()[0] == "Unknown"


def test_reactivations(models):
    rows = reports.reactivations(models.movements).collect()
    assert [(r["customer_id"], r["reporting_month"]) for r in rows] == [("u3", month("2024-05"))]


def _orders(spark, rows):
    return spark.createDataFrame(rows, CHECKOUTS_SCHEMA)


def _when(day="2024-03-05"):
    return dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)


def test_instalments_are_rounded_per_order(spark):
    base = spark.createDataFrame([("o", "s", "c", month("2024-01"), 100.0)],
                                 "order_id string, subscription_id string, customer_id string, "
                                 "subscription_start_month date, monthly_mrr_net double")
    base = base.select("customer_id", "subscription_id", "order_id", F.lit(None).cast("string").alias("country"),
                       F.lit("pro").alias("plan_name"), F.lit(1).cast("long").alias("number_of_licenses"),
                       "subscription_start_month", (F.col("monthly_mrr_net") / 12).alias("monthly_mrr"))
    values = {r[0] for r in revenue.revenue_schedule(base).select("monthly_mrr").collect()}
    assert values == {8.33}


def test_metadata_forms(spark):
    # Made-up metadata texts: a quoted tax, keys in another order, a nested promo, and broken JSON.
    rows = [("a", "s", _when(), 119.0, '{"tax_percentage": "0.19", "exchange_rate": 1.0, "currency": "EUR"}', _when()),
            ("b", "s", _when(), 10.0, '{"currency":"USD","exchange_rate":"0.9","promo":{"code":"X"}}', _when()),
            ("c", "s", _when(), 10.0, '{"currency": "EUR", "exchange_rate": 1.0, "tax_perc', _when()),
            ("d", "s", _when(), 10.0, '{"currency": "EUR", "exchange_rate": true, "tax_percentage": null}', _when())]
    got = {r["order_id"]: r for r in staging.clean_orders(_orders(spark, rows)).collect()}
    assert (got["a"]["currency"], got["a"]["exchange_rate"], got["a"]["tax_percentage"]) == ("EUR", 1.0, 0.19)
    assert (got["b"]["exchange_rate"], got["b"]["tax_percentage"]) == (0.9, 0.0)
    assert (got["c"]["currency"], got["c"]["exchange_rate"], got["c"]["tax_percentage"]) == (None, None, 0.0)
    assert (got["d"]["exchange_rate"], got["d"]["tax_percentage"]) == (None, 0.0)


def test_signup_dates(spark):
    users = spark.createDataFrame([("u", "a", "b", "e", "US", "05-01-2024"), ("v", "a", "b", "e", "us", "2024-01-05"),
                                   ("w", "a", "b", "e", "Germany ", "31-02-2024"), ("x", "a", "b", "e", None, None)],
                                  "user_id string, first_name string, last_name string, email string, country string,"
                                  " signup_date string")
    aliases = spark.createDataFrame([("US", "USA")], "alias string, country string")
    got = {r["user_id"]: (r["country"], r["signup_date"]) for r in staging.clean_users(users, aliases).collect()}
    assert got == {"u": ("USA", dt.date(2024, 1, 5)), "v": ("us", None), "w": ("Germany ", None), "x": (None, None)}


def test_invalid_term_and_tax(spark):
    with pytest.raises(ValueError):
        revenue.revenue_schedule(spark.createDataFrame([], "subscription_start_month date, monthly_mrr double"), 0)
    rows = [("o", "s", _when(), 10.0, '{"currency": "EUR", "exchange_rate": 1.0, "tax_percentage": -1}', _when())]
    staged = staging.clean_orders(_orders(spark, rows))
    subs = spark.createDataFrame([("s", "c", "pro", 1, _when(), _when())],
                                 "subscription_id string, customer_id string, plan_name string, "
                                 "number_of_licenses bigint, start_date timestamp, end_date timestamp")
    users = spark.createDataFrame([], "user_id string, country string")
    order = revenue.order_revenue(staged, staging.clean_subscriptions(subs), users).collect()
    assert [r["net_revenue_eur"] for r in order] == [None]


def test_negative_mrr_matches_no_movement(spark):
    schedule = spark.createDataFrame(
        [("c", "s1", "o1", "X", "pro", 1, month("2024-01"), month("2024-01"), 10.0, 0),
         ("c", "s2", "o2", "X", "pro", 1, month("2024-02"), month("2024-02"), -5.0, 0)], revenue.SCHEDULE_DDL)
    rows = {r["reporting_month"]: r for r in movements.mrr_movements(schedule).collect()}
    feb = rows[month("2024-02")]
    assert (feb["start_of_period"], feb["end_of_period"]) == (10, -5)
    assert feb["new_mrr"] == feb["expansion_mrr"] == feb["contraction_mrr"] == feb["lost_mrr"] == 0


def test_flows_over_time_and_grain_switch(models, spark):
    by_quarter = {(r["quarter"], r["movement"]): r["amount"] for r in
                  reports.movements_over_time(models.customer_bridge, "quarter").collect()}
    assert by_quarter[("2024-Q1", "expansion")] == 10 and by_quarter[("2024-Q1", "contraction")] == -15
    assert by_quarter[("2024-Q1", "lost")] == -5
    by_year = {(r["year"], r["movement"]): r["amount"] for r in reports.movements_by_year(models.customer_bridge).collect()}
    assert by_year[("2023", "new")] == 105
    row = movements.mrr_movements(models.schedule, grain="row")
    assert row.count() == models.movements_row_grain.count()
    with pytest.raises(ValueError):
        reports.movements_over_time(models.customer_bridge, "week")


def test_published_view_is_queryable(spark, models):
    from mrrkit.sources.tables import publish_view

    publish_view(models.monthly_bridge, "bridge_view")
    assert spark.sql("SELECT count(*) FROM bridge_view").first()[0] == 30


def test_exchange_rate_outliers_flag_strays(spark):

    # Made-up staged orders: one EUR month with a stray rate, one CHF month whose median rate is 0.
    rows = [("a", "s", dt.date(2024, 3, d), 10.0, "EUR", r, 0.0) for d, r in ((1, 1.0), (2, 1.0), (3, 1.02), (4, 1.5))]
    rows += [("b", "s", dt.date(2024, 4, 1), 10.0, "CHF", 0.0, 0.0), ("c", "s", dt.date(2024, 4, 2), 10.0, "CHF", 0.0, 0.0),
             ("d", "s", dt.date(2024, 4, 3), 10.0, "CHF", 1.1, 0.0), ("e", "s", None, 10.0, "CHF", 9.0, 0.0)]
    orders = spark.createDataFrame(rows, "order_id string, subscription_id string, order_date date, gross_amount double,"
                                         " currency string, exchange_rate double, tax_percentage double")
    got = sorted((r["order_id"], r["median_rate"], r["ratio"]) for r in anomalies.exchange_rate_outliers(orders).collect())
    assert got == [("a", 1.0, 1.5), ("b", 0.0, None), ("c", 0.0, None), ("d", 0.0, None)]


def test_concentration_with_customers_on_the_same_price(spark):
    prices = [20.0] * 100 + [10.0] * 200
    months = spark.createDataFrame([(f"c{i}", month("2024-01"), mrr) for i, mrr in enumerate(prices)],
                                   "customer_id string, reporting_month date, mrr double")
    row = insights.revenue_concentration(months).first()
    assert (row["customers"], row["total_mrr"]) == (300, 4000)
    assert (row["top_1pct_share"], row["top_10pct_share"]) == (1.5, 15.0)  # 3 and 30 customers at 20
    assert row["hhi"] == pytest.approx(0.00375)


def test_orphans_by_first_reason(spark):
    day = dt.date(2024, 1, 5)
    orders = spark.createDataFrame(
        [(f"o{i}", sub, day, 11.9, "EUR", 1.0, 0.19) for i, sub in enumerate([None, "gone", "gone", "s1", "s2", "s3", "s4"])],
        "order_id string, subscription_id string, order_date date, gross_amount double, currency string,"
        "exchange_rate double, tax_percentage double")
    subscriptions = spark.createDataFrame([("s1", None, day), ("s2", "nobody", day), ("s3", "u", None), ("s4", "u", day)],
                                          "subscription_id string, customer_id string, start_date date")
    users = spark.createDataFrame([("u", "France")], "user_id string, country string")
    got = {r["reason"]: (r["orders"], r["net_revenue_eur"]) for r in
           anomalies.orphan_orders(orders, subscriptions, users).collect()}
    assert got == {"no_subscription_id": (1, 10), "unknown_subscription": (2, 20), "null_customer": (1, 10),
                   "unknown_customer": (1, 10), "no_start_date": (1, 10)}

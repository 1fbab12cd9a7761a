"""Slice counts, filled exchange rates and survival on small made-up tables with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mrrkit.operators import slice_counts
from mrrkit.operators.exchange_rates import fill_exchange_rates, orders_without_rate
from mrrkit.operators.survival import customer_survival
from mrrkit.plans import jobs
from tests.conftest import data_dir, duck_over

DAY = dt.date(2024, 3, 10)
ORDERS = ("order_id string, subscription_id string, order_date date, gross_amount double, currency string, exchange_rate double, "
          "tax_percentage double")


def test_missing_rates_come_from_the_latest_day_that_has_one(spark):
    def order(name, day, currency, rate, tax=0.0):
        return name, "s", None if day is None else DAY + dt.timedelta(day), 100.0, currency, rate, tax

    orders = spark.createDataFrame([
        order("a", 0, "USD", 0.9), order("b", 0, "USD", 0.8), order("c", 0, "USD", 0.8), order("d", 0, "USD", 0.95),
        order("e", 5, "USD", 0.7), order("zero", 7, "USD", 0.0),
        order("same day", 0, "USD", None), order("later", 4, "USD", None), order("last", 9, "USD", None, -1.0),
        order("before", -3, "USD", None, 0.25), order("case", 0, "usd", None), order("no day", None, "USD", None),
        order("no currency", 0, None, None), order("same day", 0, "USD", None),
    ], ORDERS)
    filled = fill_exchange_rates(orders)
    assert filled.count() == 14 and filled.where("rate_filled").count() == 5
    assert {r.order_id: r.exchange_rate for r in filled.where("rate_date is null and exchange_rate is not null").collect()} == {
        "a": 0.9, "b": 0.8, "c": 0.8, "d": 0.95, "e": 0.7, "zero": 0.0}
    found = {r.order_id: (r.rate_date and (r.rate_date - DAY).days, r.exchange_rate, r.net_revenue_eur)
             for r in orders_without_rate(filled).collect()}
    assert found == {"same day": (0, 0.8, 80.0), "later": (0, 0.8, 80.0), "last": (5, 0.7, None), "before": (0, 0.8, 64.0),
                     "case": (None, None, None), "no day": (None, None, None), "no currency": (None, None, None)}


def test_survival_counts_pending_renewals_as_open(spark):
    """Contract starts are known up to May: who pays until March is lost in April, who pays until May may still renew."""
    months = {"short": [1, 2, 3], "long": [1, 2, 3, 4, 5], "back": [2, 4, 5], "new": [5], "free": []}
    rows = [(who, dt.date(2024, month, 1), 10.0) for who, paid in months.items() for month in paid] + [("free", dt.date(2024, 1, 1), 0.0)]
    customer_month = spark.createDataFrame(rows, "customer_id string, reporting_month date, mrr double")
    cohorts = spark.createDataFrame([(who, "pro" if who != "new" else None) for who in months], "customer_id string, first_plan_name string")
    schedule = spark.createDataFrame([("new", dt.date(2024, 5, 1)), (None, dt.date(2024, 9, 1))],
                                     "customer_id string, subscription_start_month date")
    got = {(r.plan_name, r.months): (r.at_risk, r.lost_customers, r.open_customers, round(r.survival_percentage, 6))
           for r in customer_survival(customer_month, cohorts, schedule).collect()}
    assert got == {("pro", 1): (3, 1, 0, 66.666667), ("pro", 2): (2, 0, 0, 66.666667), ("pro", 3): (2, 1, 0, 33.333333),
                   ("pro", 4): (1, 0, 0, 33.333333), ("pro", 5): (1, 0, 1, 33.333333), ("Unknown", 1): (1, 0, 1, 100.0)}


def test_stored_counts_answer_any_choice_of_months_countries_and_plans(spark):
    """20,000 customers, most of them in several months: counts stay within 5 % and small ones are exact."""
    measures = {name: "0.0" for name in slice_counts.COUNTED.values()} | {"end_of_period_mrr": "10.0", "lost_mrr": "if(id % 400 = 0, -1.0, 0.0)"}
    bridge = (spark.range(20_000).withColumn("month", F.explode(F.sequence(F.lit(1), (F.col("id") % 14 + 1).cast("int"))))
              .selectExpr("if(id = 7, '', concat('c', id)) as customer_id", "add_months(date'2023-12-01', month) as reporting_month",
                          "if(id % 3 = 0, '', concat('land', id % 5)) as country", "if(id % 2 = 0, 'pro', 'Unknown') as plan_name",
                          *[f"cast({value} as double) as {name}" for name, value in measures.items()])
              .withColumn("year", F.date_format("reporting_month", "yyyy")))
    stored = slice_counts.customer_sketches(bridge).checkpoint()
    chosen = "country in ('', 'land1', 'land4') and reporting_month between '2024-11-01' and '2025-01-01'"
    exact = bridge.where(chosen).agg(F.countDistinct("customer_id")).first()[0]
    assert abs(slice_counts.count_customers(stored.where(chosen)).first().end_customers / exact - 1) < 0.05
    slices = {(r.year, r.country, r.plan_name): r for r in slice_counts.slice_customer_counts(stored).collect()}
    assert len(slices) == 3 * 7 * 3
    assert slices[None, None, None].lost_customers == 50 and slices[None, None, None].new_customers == 0
    for key, row in slices.items():
        own = bridge.where(" and ".join(["true", *[f"{c} = '{v}'" for c, v in zip(slice_counts.SLICE_LEVELS, key) if v is not None]]))
        if None in (key[0], key[1]) and key[2] is None:
            assert abs(row.end_customers / own.agg(F.countDistinct("customer_id")).first()[0] - 1) < 0.05


def test_slices_of_odd_tables_stay_within_the_bounds(spark):
    folder = data_dir("odd")
    exact = {row[:3]: row[3:] for row in duck_over(folder).sql(slice_counts.SLICE_CUSTOMER_COUNTS_SQL).fetchall()}
    got = {tuple(row)[:3]: tuple(row)[3:] for row in jobs.slice_customer_counts(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for key, counts in exact.items():
        assert all(a == b if b <= 100 else abs(a / b - 1) < 0.05 for a, b in zip(got[key], counts))

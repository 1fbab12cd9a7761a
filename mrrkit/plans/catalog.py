"""The query catalog: one function per query, each taking a session and a source folder.

Every function reads the raw tables under ``source_dir`` (``<name>.parquet``)
and returns a lazy DataFrame over the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrkit.operators import (
    anomalies, approx, checks, drivers, forecast, insights, quality, reconciliation, reports, retention, survival,
)
from mrrkit.operators.staging import stage_order_rows
from mrrkit.plans.models import RevenueModels


def _models(spark: SparkSession, source_dir: str) -> RevenueModels:
    return RevenueModels.load(spark, source_dir)


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged checkouts."""
    return _models(spark, source_dir).orders


def clean_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged subscriptions."""
    return _models(spark, source_dir).subscriptions


def clean_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged users."""
    return _models(spark, source_dir).users


def order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with customer, country, month keys and EUR revenue."""
    return _models(spark, source_dir).order_revenue


def revenue_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders spread over their twelve months."""
    return _models(spark, source_dir).schedule


def month_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reporting months of the bridge."""
    return _models(spark, source_dir).spine


def customer_month_mrr(spark: SparkSession, source_dir: str) -> DataFrame:
    """MRR per customer and month."""
    return _models(spark, source_dir).customer_month


def mrr_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer-month movements."""
    return _models(spark, source_dir).movements


def mrr_movements_row_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movements over schedule rows, without summing overlaps."""
    return _models(spark, source_dir).movements_row_grain


def monthly_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly MRR bridge."""
    return _models(spark, source_dir).monthly_bridge


def customer_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bridge per customer and month."""
    return _models(spark, source_dir).customer_bridge


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acquisition cohort per customer."""
    return _models(spark, source_dir).customer_cohorts


def segment_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention per cohort, age, country and plan."""
    return _models(spark, source_dir).segments


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention per cohort and age."""
    return _models(spark, source_dir).cohort_retention


def cohort_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled segment retention."""
    return _models(spark, source_dir).cohort_report


def not_null_failures(spark: SparkSession, source_dir: str, table: str = "clean_subscriptions",
                      column: str = "start_date") -> DataFrame:
    """Rows of a staged table or model where a column is null."""
    return quality.not_null_failures(_models(spark, source_dir).tables()[table], column)


def unique_failures(spark: SparkSession, source_dir: str, table: str = "clean_orders",
                    column: str = "order_id") -> DataFrame:
    """Values of a column held by more than one row."""
    return quality.unique_failures(_models(spark, source_dir).tables()[table], column)


def accepted_values_failures(spark: SparkSession, source_dir: str, table: str = "clean_subscriptions",
                             column: str = "plan_name", values: tuple = ("pro", "starter")) -> DataFrame:
    """Values of a column outside an accepted list."""
    return quality.accepted_values_failures(_models(spark, source_dir).tables()[table], column, list(values))


def run_data_tests(spark: SparkSession, source_dir: str, fail_on_error: bool = False) -> DataFrame:
    """All 36 declared checks over the staged tables and models, one row per check.

    With ``fail_on_error`` the report is collected (36 rows) and the call raises
    when a check of severity error fails; warnings never fail.

    Staged orders, their revenue and the paid subscriptions are stored once and then checked; the schedule and the movements,
    many times as long, are spread from them whenever they are read.
    """
    models = _models(spark, source_dir).store("orders", "order_revenue").store_paid_subscriptions().store("segments")
    report = quality.data_test_report(models.tables())
    if fail_on_error:
        quality.raise_on_errors([r.asDict() for r in report.collect()])
    return report


def source_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of known raw-data problems."""
    m = _models(spark, source_dir)
    s = m.sources
    return anomalies.source_anomalies(s.checkouts, s.subscriptions, s.app_users, m.orders)


def duplicate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that arrive more than once."""
    m = _models(spark, source_dir)
    return anomalies.duplicate_orders(m.sources.checkouts, m.orders)


def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that reach no subscription or user."""
    m = _models(spark, source_dir)
    return anomalies.orphan_orders(m.orders, m.subscriptions, m.users)


def metadata_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ways in which the checkout metadata deviates from the expected JSON."""
    return anomalies.metadata_anomalies(_models(spark, source_dir).sources.checkouts)


def overlapping_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer-months covered by more than one order."""
    return anomalies.overlapping_subscriptions(_models(spark, source_dir).schedule)


def schedule_rounding_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose instalments do not add up to their net revenue."""
    return anomalies.schedule_rounding_residuals(_models(spark, source_dir).order_revenue)


def plan_label_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose bridge plan label is not their latest plan."""
    m = _models(spark, source_dir)
    return anomalies.plan_label_mismatch(m.movements, m.subscription_months)


def term_length_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions whose term is not twelve months."""
    return anomalies.term_length_anomalies(_models(spark, source_dir).subscriptions)


def exchange_rate_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with an exchange rate far from their currency-month median."""
    return anomalies.exchange_rate_outliers(_models(spark, source_dir).orders)


def negative_mrr_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer-months with negative MRR."""
    m = _models(spark, source_dir)
    return anomalies.negative_mrr_rows(m.customer_month, m.spine)


def country_values_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country spellings after standardisation, with users and MRR."""
    m = _models(spark, source_dir)
    return anomalies.country_values_report(m.users, m.customer_bridge, m.sources.country_aliases)


def users_without_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who never produced scheduled revenue."""
    m = _models(spark, source_dir)
    return anomalies.users_without_revenue(m.users, m.customer_cohorts)


def bridge_invariants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance and continuity of each bridge month."""
    return checks.bridge_invariants(_models(spark, source_dir).monthly_bridge)


def bridge_closure_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Do all flows net to zero and does the bridge close at zero?"""
    return checks.bridge_closure_check(_models(spark, source_dir).monthly_bridge)


def cohort_calendar_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort MRR by calendar month against the bridge."""
    m = _models(spark, source_dir)
    return checks.cohort_calendar_reconciliation(m.cohort_retention, m.monthly_bridge)


def retention_percentage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recomputed retention percentages."""
    return checks.retention_percentage_check(_models(spark, source_dir).cohort_retention)


def spine_gap_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar months missing from the spine."""
    m = _models(spark, source_dir)
    return checks.spine_gap_losses(m.spine, m.customer_month)


def _sliced(spark: SparkSession, source_dir: str, years, plans, countries) -> DataFrame:
    return reports.slice_report(_models(spark, source_dir).customer_bridge, years, plans, countries)


def slice_report(spark: SparkSession, source_dir: str, years: list[str] | None = None,
                 plans: list[str] | None = None, countries: list[str] | None = None) -> DataFrame:
    """Customer bridge rows for a slice of years, plans and countries (default: everything)."""
    return _sliced(spark, source_dir, years, plans, countries)


def movement_kpis(spark: SparkSession, source_dir: str, years=None, plans=None, countries=None) -> DataFrame:
    """Totals of the four flows and their customers for a slice."""
    return reports.movement_kpis(_sliced(spark, source_dir, years, plans, countries))


def mrr_trend(spark: SparkSession, source_dir: str, years=None, plans=None, countries=None) -> DataFrame:
    """Closing MRR per month with peak and low flags for a slice."""
    return reports.mrr_trend(_sliced(spark, source_dir, years, plans, countries))


def mrr_by_plan(spark: SparkSession, source_dir: str, as_of: str | None = None, years=None, plans=None,
                countries=None) -> DataFrame:
    """Closing MRR and share per plan."""
    return reports.mrr_by_segment(_sliced(spark, source_dir, years, plans, countries), "plan_name", as_of)


def mrr_by_country(spark: SparkSession, source_dir: str, as_of: str | None = None, years=None, plans=None,
                   countries=None) -> DataFrame:
    """Closing MRR and share per country."""
    return reports.mrr_by_segment(_sliced(spark, source_dir, years, plans, countries), "country", as_of)


def mrr_waterfall(spark: SparkSession, source_dir: str, start: str | None = None, end: str | None = None,
                  years=None, plans=None, countries=None) -> DataFrame:
    """Six waterfall steps from opening to closing MRR."""
    return reports.mrr_waterfall(_sliced(spark, source_dir, years, plans, countries), start, end)


def movements_by_year(spark: SparkSession, source_dir: str, years=None, plans=None, countries=None) -> DataFrame:
    """The four flows per calendar year."""
    return reports.movements_by_year(_sliced(spark, source_dir, years, plans, countries))


def customer_counts(spark: SparkSession, source_dir: str, dim: str = "country") -> DataFrame:
    """Distinct customers behind each measure per month and segment."""
    return reports.customer_counts(_models(spark, source_dir).customer_bridge, dim)


def reactivations(spark: SparkSession, source_dir: str) -> DataFrame:
    """New MRR from returning customers."""
    return reports.reactivations(_models(spark, source_dir).movements)


def arr_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """ARR per month and plan."""
    return reports.arr_by_month(_models(spark, source_dir).customer_bridge)


def retention_matrix(spark: SparkSession, source_dir: str, years: list[int] | None = None,
                     plans: list[str] | None = None, countries: list[str] | None = None) -> DataFrame:
    """Cohort x age retention matrix for a slice."""
    return reports.retention_matrix(_models(spark, source_dir).cohort_report, years, plans, countries)


def net_revenue_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing twelve-month net revenue retention."""
    m = _models(spark, source_dir)
    return retention.net_revenue_retention(m.customer_month, m.spine)


def gross_revenue_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing twelve-month gross revenue retention."""
    m = _models(spark, source_dir)
    return retention.gross_revenue_retention(m.customer_month, m.spine)


def plan_migrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan changes at renewal."""
    return retention.plan_migrations(_models(spark, source_dir).schedule)


def renewal_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renewals, changes and losses after each contract year."""
    m = _models(spark, source_dir)
    return retention.renewal_outcomes(m.customer_month, m.schedule)


def upcoming_renewals(spark: SparkSession, source_dir: str, as_of: str = "2025-06-01",
                      horizon_months: int = 3) -> DataFrame:
    """Contract years ending soon, by MRR at stake."""
    return retention.upcoming_renewals(_models(spark, source_dir).schedule, as_of, horizon_months)


def churn_by_term_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lost MRR by customer age."""
    m = _models(spark, source_dir)
    return retention.churn_by_term_age(m.movements, m.customer_cohorts)


def cohort_customer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paying customers and logo retention per cohort and age."""
    m = _models(spark, source_dir)
    return retention.cohort_customer_counts(m.customer_month, m.customer_cohorts)


def cumulative_cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime revenue per cohort by age."""
    m = _models(spark, source_dir)
    return retention.cumulative_cohort_revenue(m.cohort_retention, m.customer_cohorts)


def signup_to_cohort_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months from signup to first revenue."""
    m = _models(spark, source_dir)
    return retention.signup_to_cohort_gap(m.users, m.customer_cohorts)


def customer_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per customer."""
    m = _models(spark, source_dir)
    return retention.customer_lifetime(m.customer_month, m.spine)


def top_customers_by_mrr(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top customers by MRR per month."""
    return insights.top_customers_by_mrr(_models(spark, source_dir).customer_month, k)


def revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concentration of MRR per month."""
    return insights.revenue_concentration(_models(spark, source_dir).customer_month)


def revenue_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings per currency and month."""
    return insights.revenue_by_currency(_models(spark, source_dir).orders)


def tax_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax per country and year."""
    m = _models(spark, source_dir)
    return insights.tax_by_country(m.orders, m.subscriptions, m.users)


def deferred_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed, recognised and deferred revenue per month."""
    m = _models(spark, source_dir)
    return insights.deferred_revenue(m.order_revenue, m.schedule)


def seat_revenue_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """MRR per licence by plan and month."""
    return insights.seat_revenue_by_plan(_models(spark, source_dir).schedule)


def segment_mrr_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """MRR per month, country and plan."""
    return insights.segment_mrr_by_month(_models(spark, source_dir).schedule)


def payment_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment lag behind contract start, by plan."""
    m = _models(spark, source_dir)
    return insights.payment_timing(m.orders, m.subscriptions)


def approx_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated active customers per month and country."""
    return approx.approx_active_customers(_models(spark, source_dir).customer_bridge)


def approx_mrr_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate MRR percentiles per month."""
    return approx.approx_mrr_percentiles(_models(spark, source_dir).customer_month)


def retention_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projected retained MRR beyond each cohort's last observed age."""
    return retention.retention_projection(_models(spark, source_dir).store("cohort_retention").cohort_retention)


def mrr_forecast(spark: SparkSession, source_dir: str, horizon_months: int = 12) -> DataFrame:
    """Closing MRR forecast after the last month with complete bookings."""
    return forecast.mrr_forecast(_models(spark, source_dir).store("monthly_bridge").monthly_bridge, horizon_months)


def churn_propensity(spark: SparkSession, source_dir: str, as_of: str = "2025-06-01",
                     horizon_months: int = 3) -> DataFrame:
    """Chance of not renewing for customers whose contract year ends soon."""
    m = _models(spark, source_dir).store_paid_subscriptions()
    examples = forecast.renewal_examples(m.subscription_months, m.customer_month, m.customer_cohorts)
    return forecast.churn_propensity(examples.checkpoint(), as_of, horizon_months)


def quick_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gained over lost MRR per month."""
    return reports.quick_ratio(_models(spark, source_dir).monthly_bridge)


def logo_churn_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers lost per month as a share of opening customers."""
    return retention.logo_churn_by_month(_models(spark, source_dir).customer_bridge)


def movement_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """The subscriptions behind each customer's MRR movement."""
    m = _models(spark, source_dir)
    return drivers.movement_drilldown(m.movements, m.subscription_months, m.spine)


def expansion_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expansion and contraction per month, split into seats and revenue per seat."""
    m = _models(spark, source_dir)
    return drivers.expansion_drivers(m.subscription_months, m.spine)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and revenue from landed checkouts to the schedule, step by step."""
    m = _models(spark, source_dir)
    return reconciliation.revenue_reconciliation(stage_order_rows(m.sources.checkouts), m.subscriptions, m.users, m.order_revenue)


def customer_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers still paying after each month of their life, per first plan."""
    m = _models(spark, source_dir)
    return survival.customer_survival(m.customer_month, m.customer_cohorts, m.subscription_months)

"""The model chain over one set of raw sources.

Attributes are built lazily and once per instance, so a job that needs several
models (for example both bridges) shares one lazy plan for the common steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mrrkit.functions.money import DEFAULT_TERM_MONTHS
from mrrkit.operators import cohorts, marts, movements, revenue, skew, staging
from mrrkit.session import shared_dir
from mrrkit.sources.raw import RawSources


class RevenueModels:
    """Staged tables, schedule, movements, cohorts and marts for one input."""

    def __init__(self, sources: RawSources, term_months: int = DEFAULT_TERM_MONTHS,
                 schedule: DataFrame | None = None, orders: DataFrame | None = None,
                 paid_subscriptions: DataFrame | None = None):
        self.sources = sources
        self.term_months = term_months
        self._schedule_given = schedule is not None
        if schedule is not None:
            self.__dict__["schedule"] = schedule
        self._subscriptions_given = paid_subscriptions is not None
        if paid_subscriptions is not None:
            self.__dict__["paid_subscriptions"] = paid_subscriptions
        self._orders_given = orders is not None
        if orders is not None:
            self.__dict__["orders"] = orders

    def materialize_schedule(self) -> "RevenueModels":
        """Checkpoint the schedule into the shared folder so that every later model reads it once.

        Used by jobs that build many models from one schedule; the checkpoint
        also cuts the lineage, so a lost executor recomputes from the stored
        schedule rather than from the raw sources.
        """
        shared_dir(self.schedule.sparkSession)
        self.__dict__["schedule"] = self.schedule.checkpoint(eager=True)
        self._schedule_given = True
        for name in ("customer_month_cents", "spine", "customer_month", "movements", "movements_row_grain", "monthly_bridge",
                     "customer_bridge", "customer_cohorts", "segments", "cohort_retention", "cohort_report"):
            self.__dict__.pop(name, None)
        return self

    def store(self, *names: str) -> "RevenueModels":
        """Checkpoint these attributes into the shared folder, in the given order, so that each is worked out once.

        Models built from them read what is stored. Call it before any of those is used.
        """
        for name in names:
            df = getattr(self, name)
            shared_dir(df.sparkSession)
            self.__dict__[name] = df.checkpoint(eager=True)
        return self

    def tables(self) -> "ModelTables":
        """Every staged table and model by name; only those asked for are prepared."""
        return ModelTables(self)

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str, term_months: int = DEFAULT_TERM_MONTHS) -> "RevenueModels":
        return cls(RawSources.load(spark, source_dir), term_months)

    @cached_property
    def orders(self) -> DataFrame:
        return staging.clean_orders(self.sources.checkouts)

    @cached_property
    def subscriptions(self) -> DataFrame:
        return staging.clean_subscriptions(self.sources.subscriptions)

    @cached_property
    def users(self) -> DataFrame:
        return staging.clean_users(self.sources.app_users, self.sources.country_aliases)

    @cached_property
    def hot_subscriptions(self) -> list:
        """Subscriptions that may carry a large share of the orders (bounded list, one column scan)."""
        if self._orders_given:
            return skew.frequent_keys(self.orders, "subscription_id")
        return skew.frequent_keys(self.sources.checkouts, "subscription_id")

    @cached_property
    def order_revenue(self) -> DataFrame:
        return revenue.order_revenue(self.orders, self.subscriptions, self.users, self.term_months,
                                     self.hot_subscriptions)

    @cached_property
    def schedule(self) -> DataFrame:
        return revenue.revenue_schedule(self.order_revenue, self.term_months)

    @cached_property
    def paid_subscriptions(self) -> DataFrame:
        return revenue.paid_subscriptions(self.orders, self.subscriptions, self.users, self.term_months)

    @cached_property
    def subscription_months(self) -> DataFrame:
        """The schedule with the orders of each subscription summed, which is what all sums per customer are built from."""
        if self._schedule_given and not self._subscriptions_given:
            return self.schedule
        return revenue.subscription_schedule(self.paid_subscriptions, self.term_months)

    def store_paid_subscriptions(self) -> "RevenueModels":
        """Checkpoint the paid subscriptions, for jobs that build several models from them.

        They have one row per subscription, where the schedule has one per order and month.
        """
        self.store("paid_subscriptions")
        self.__dict__["paid_subscriptions"] = revenue.by_customer(self.paid_subscriptions)
        return self

    @cached_property
    def customer_month_cents(self) -> DataFrame:
        return movements.customer_month_cents(self.subscription_months)

    @cached_property
    def spine(self) -> DataFrame:
        if self._schedule_given:
            return movements.month_spine(self.schedule)
        return movements.spine_from_sources(self.orders, self.subscriptions, self.term_months)

    @cached_property
    def customer_month(self) -> DataFrame:
        return movements.customer_month_mrr(self.subscription_months)

    @cached_property
    def movements(self) -> DataFrame:
        return movements.mrr_movements(self.subscription_months, self.spine, self.customer_month_cents)

    @cached_property
    def movements_row_grain(self) -> DataFrame:
        if self._schedule_given:
            return movements.mrr_movements_row_grain(self.schedule, self.spine)
        # All orders of a subscription meet in one task next, so spreading the frequent ones for this join would gain nothing.
        orders = revenue.order_revenue(self.orders, self.subscriptions, self.users, self.term_months)
        return movements.mrr_movements_row_grain(revenue.revenue_schedule(orders, 1), self.spine, self.term_months)

    @cached_property
    def monthly_bridge(self) -> DataFrame:
        return marts.monthly_bridge(self.movements)

    @cached_property
    def customer_bridge(self) -> DataFrame:
        return marts.customer_bridge(self.movements)

    @cached_property
    def customer_cohorts(self) -> DataFrame:
        return cohorts.customer_cohorts(self.subscription_months)

    @cached_property
    def segments(self) -> DataFrame:
        return cohorts.segment_retention(self.subscription_months)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return cohorts.cohort_retention(self.segments)

    @cached_property
    def cohort_report(self) -> DataFrame:
        return cohorts.cohort_report(self.segments)


class ModelTables(Mapping):
    """The staged tables and models of a :class:`RevenueModels` by name."""

    NAMES = {
        "clean_orders": "orders", "clean_subscriptions": "subscriptions", "clean_users": "users",
        "order_revenue": "order_revenue", "revenue_schedule": "schedule", "month_spine": "spine",
        "customer_month_mrr": "customer_month", "mrr_movements": "movements", "customer_cohorts": "customer_cohorts",
        "segment_retention": "segments", "monthly_bridge": "monthly_bridge", "customer_bridge": "customer_bridge",
        "cohort_retention": "cohort_retention", "cohort_report": "cohort_report",
    }

    def __init__(self, models: RevenueModels):
        self._models = models

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self._models, self.NAMES[name])

    def __iter__(self) -> Iterator[str]:
        return iter(self.NAMES)

    def __len__(self) -> int:
        return len(self.NAMES)

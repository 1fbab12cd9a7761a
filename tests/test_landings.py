"""Jobs that merge landings into stored tables: repeats, corrections, late rows and runs that break off."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

from mrrkit.operators.staging import CLEAN_ORDER_COLUMNS, clean_orders
from mrrkit.plans import landings, order_versions
from mrrkit.plans.landings import land, landed_schedule, landing_state, waiting_orders
from mrrkit.plans.models import RevenueModels
from mrrkit.sources.schemas import CHECKOUTS_SCHEMA
from mrrkit.streaming import quarantine
from tests.compare import canonical_rows, diff
from tests.conftest import data_dir, duck_over
from tests.scenario import scenario

UTC = dt.timezone.utc


def checkouts(spark, *rows: tuple):
    """Made-up orders (order, subscription, amount, rate, day of landing)."""
    paid = dt.datetime(2024, 1, 5, 12, tzinfo=UTC)
    return spark.createDataFrame([
        (order, subscription, paid, amount, json.dumps({"currency": "EUR", "exchange_rate": rate, "tax_percentage": 0}),
         dt.datetime.fromisoformat(day).replace(tzinfo=UTC)) for order, subscription, amount, rate, day in rows], CHECKOUTS_SCHEMA)


def rows(df):
    return canonical_rows([tuple(r) for r in df.collect()])


@pytest.fixture
def folder(tmp_root):
    return os.path.join(tmp_root, uuid.uuid4().hex)


def files(folder: str) -> dict:
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder) for name in names}


def test_a_corrected_order_closes_its_earlier_version(spark, folder):
    first = checkouts(spark, ("a", "s1", 10.0, 1, "2024-01-10"), ("b", "s1", 5.0, 1, "2024-01-11"))
    later = checkouts(spark, ("a", "s1", 12.0, 1, "2024-03-02"), ("a", "s1", 10.0, 1, "2024-03-09"), ("c", "s2", 1.0, 1, "2024-03-03"))
    order_versions.merge_order_versions(first, folder)
    found = order_versions.merge_order_versions(later, folder)
    dates = {(r.order_id, r.gross_amount): (r.valid_from.strftime("%m-%d"), r.valid_to and r.valid_to.strftime("%m-%d"), r.is_current)
             for r in found.collect()}
    # The first amount lands again after the correction; it stays the earlier version.
    assert dates == {("a", 10.0): ("01-10", "03-02", False), ("a", 12.0): ("03-02", None, True),
                     ("b", 5.0): ("01-11", None, True), ("c", 1.0): ("03-03", None, True)}
    as_of = order_versions.orders_as_of(spark, folder, "2024-02-01 00:00:00+00:00").collect()
    assert sorted((r.order_id, r.gross_amount) for r in as_of) == [("a", 10.0), ("b", 5.0)]


def test_repeated_loads_leave_the_history_as_it_is(spark, folder):
    both = [checkouts(spark, ("a", "s1", 10.0, 1, "2024-01-10")), checkouts(spark, ("a", None, 10.0, 1, "2024-02-10"))]
    for batch in both:
        order_versions.merge_order_versions(batch, folder)
    before = files(folder)
    for batch in both:
        order_versions.merge_order_versions(batch, folder)
    assert files(folder) == before


def test_the_order_of_loads_does_not_matter(spark, folder):
    batches = [checkouts(spark, ("a", "s1", amount, 1, day), ("b", "s1", 1.0, 1, day))
               for amount, day in ((1.0, "2024-03-01"), (2.0, "2024-01-01"), (3.0, "2024-01-01"), (2.0, "2024-05-01"))]
    found = []
    for name, order in (("x", batches), ("y", batches[::-1])):
        for batch in order:
            order_versions.merge_order_versions(batch, f"{folder}/{name}")
        found.append(rows(order_versions.order_versions(spark, f"{folder}/{name}")))
    assert found[0] == found[1]


def test_history_of_all_orders(spark, folder):
    raw = spark.read.parquet(f"{data_dir('odd')}/checkouts.parquet")
    history = order_versions.merge_order_versions(raw, folder)
    problems = diff([tuple(r) for r in history.collect()], duck_over(data_dir("odd")).sql(order_versions.ORDER_VERSIONS_SQL).fetchall())
    assert not problems, problems
    assert rows(history.select(*CLEAN_ORDER_COLUMNS)) == rows(clean_orders(raw))


def test_waiting_orders_are_scheduled_when_their_subscription_lands(spark, folder):
    sources = scenario(spark)
    late = sources.subscriptions.where("subscription_id in ('s1', 's6')")
    early = sources.subscriptions.where("subscription_id not in ('s1', 's6')")
    none = sources.checkouts.where("false")
    land(sources.replace(subscriptions=early), folder, "1")
    assert sorted(r.order_id for r in waiting_orders(spark, folder).collect()) == ["o1", "o10", "o6"]
    expected = RevenueModels(sources.replace(subscriptions=early)).schedule.where("customer_id is not null")
    assert rows(landed_schedule(spark, folder)) == rows(expected)
    for landing in ("2", "2"):  # the same landing comes twice
        land(sources.replace(subscriptions=late, checkouts=none), folder, landing)
        assert rows(landed_schedule(spark, folder)) == rows(RevenueModels(sources).schedule)
        assert [r.order_id for r in waiting_orders(spark, folder).collect()] == ["o10"]
    land(sources, folder, "3")  # everything lands again
    assert rows(landed_schedule(spark, folder)) == rows(RevenueModels(sources).schedule)
    state = landing_state(spark, folder).first()
    assert (state.staged_orders, state.waiting_orders, state.schedule_rows) == (10, 1, 96)


def test_a_landing_reads_on_only_the_subscriptions_that_it_pays_for(spark, folder, monkeypatch):
    sources = scenario(spark)
    land(sources.replace(checkouts=sources.checkouts.where("order_id <> 'o1'")), folder, "1")
    used = []

    def models(landed, **given):
        used.append(sorted(r.subscription_id for r in landed.subscriptions.collect()))
        return RevenueModels(landed, **given)

    monkeypatch.setattr(landings, "RevenueModels", models)
    land(sources.replace(checkouts=sources.checkouts.where("order_id = 'o1'"), subscriptions=sources.subscriptions.where("false")),
         folder, "2")
    assert used == [["s1"]]
    assert rows(landed_schedule(spark, folder)) == rows(RevenueModels(sources).schedule)


def test_a_conflict_moves_the_earlier_order_into_quarantine(spark, folder):
    quarantine.sort_out(checkouts(spark, ("a", "s1", 10.0, 1, "2024-01-10"), ("b", None, -5.0, None, "2024-01-10")), folder)
    assert [r.order_id for r in quarantine.accepted_orders(spark, folder).collect()] == ["a"]
    second = checkouts(spark, ("a", "s1", 12.0, 1, "2024-03-02"), ("a", "s1", 10.0, 1, "2024-03-02"))
    for _ in range(2):
        quarantine.sort_out(second, folder)
        assert quarantine.accepted_orders(spark, folder).count() == 0
        found = {(r.order_id, r.gross_amount): r.reasons for r in quarantine.quarantined_orders(spark, folder).collect()}
        assert found == {("a", 10.0): "order_id", ("a", 12.0): "order_id", ("b", -5.0): "exchange_rate,subscription_id"}


def test_quarantine_survives_a_break_between_its_two_writes(spark, folder, monkeypatch):
    landing, out = f"{folder}/landing", f"{folder}/out"
    checkouts(spark, ("a", "s1", 10.0, 1, "2024-01-10"), ("b", "s1", 5.0, 1, "2024-01-10")).write.parquet(landing)
    quarantine.stream_quarantine_orders(spark, landing, out)
    checkouts(spark, ("a", "s1", 12.0, 1, "2024-01-12"), ("c", "s1", 1.0, 1, "2024-01-12")).write.mode("append").parquet(landing)

    write = quarantine.replace_months

    def breaks_off(rows_, stored, path, months):
        if path.endswith("accepted_orders"):
            raise OSError("made up for the test")
        write(rows_, stored, path, months)

    monkeypatch.setattr(quarantine, "replace_months", breaks_off)
    with pytest.raises(Exception, match="made up for the test"):
        quarantine.stream_quarantine_orders(spark, landing, out, max_files_per_trigger=50)
    monkeypatch.undo()
    found = quarantine.stream_quarantine_orders(spark, landing, out, max_files_per_trigger=50)
    assert sorted(r.gross_amount for r in found.collect()) == [10.0, 12.0]
    assert sorted(r.order_id for r in quarantine.accepted_orders(spark, out).collect()) == ["b", "c"]


def test_a_continuous_quarantine_can_be_stopped(spark, folder):
    checkouts(spark, ("a", None, 10.0, 1, "2024-01-10")).write.parquet(f"{folder}/landing")
    query = quarantine.stream_quarantine_orders(spark, f"{folder}/landing", f"{folder}/out", available_now=False)
    query.processAllAvailable()
    query.stop()
    assert not query.isActive
    assert quarantine.quarantined_orders(spark, f"{folder}/out").count() == 1

"""Stored-table jobs, exports, the CSV round trip, incremental merges and streaming."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from mrrkit.plans import jobs
from mrrkit.plans.models import RevenueModels
from mrrkit.plans.staged_store import add_batch, staged_orders
from mrrkit.plans.upsert import merge_checkouts, stored_schedule
from mrrkit.operators.staging import stage_order_rows
from mrrkit.sources import csvio
from mrrkit.sources.schemas import USERS_TEXT_SCHEMA
from mrrkit.streaming import jobs as streams
from tests.compare import canonical_rows
from tests.conftest import data_dir
from tests.scenario import scenario


def rows(df):
    return canonical_rows([tuple(r) for r in df.collect()])


def test_amount_text(spark):
    df = spark.createDataFrame([(95.82,), (100.0,), (-5.5,), (0.0,), (1234567.891,), (0.1,), (None,)], "x double")
    got = [r[0] for r in df.select(csvio.amount_text("x")).collect()]
    assert got == ["95.82", "100", "-5.5", "0", "1234567.89", "0.1", None]


def test_users_csv_round_trip(spark, tmp_root):
    # Made-up users with awkward text: commas, quotes, a line break, padding, accents, empty and null fields.
    users = spark.createDataFrame([
        ("u1", "Ann, Jr.", 'O"Neil', "a@example.com", "Germany ", "01-02-2023"),
        ("u2", "Zoë", "Line\nBreak", None, "", "31-02-2024"),
        ("u2", "Zoë", "Line\nBreak", None, "", "31-02-2024"),
        ("u3", " lead", "trail ", "c@example.com", "Österreich", None)], USERS_TEXT_SCHEMA)
    path = os.path.join(tmp_root, "users_csv")
    (users.coalesce(1).write.mode("overwrite").option("header", True).option("lineSep", "\r\n")
     .option("quote", '"').option("escape", '"').option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = csvio.read_users_csv(spark, path)
    expected = [tuple(None if v == "" else v for v in r) for r in users.collect()]
    assert rows(back) == canonical_rows(expected)
    assert csvio.count_unparsed(spark, path, USERS_TEXT_SCHEMA) == 0


def test_bridge_job_is_a_full_refresh(spark, tmp_root):
    out = os.path.join(tmp_root, "bridge_job")
    first = rows(jobs.build_mrr_movements(spark, data_dir("sf0.001"), out))
    second = rows(jobs.build_mrr_movements(spark, data_dir("sf0.001"), out))
    assert first == second
    assert rows(spark.read.parquet(f"{out}/monthly_bridge")) == rows(RevenueModels.load(spark, data_dir("sf0.001"))
                                                                      .monthly_bridge)
    stored = spark.read.parquet(f"{out}/customer_bridge").count()
    assert stored == RevenueModels.load(spark, data_dir("sf0.001")).customer_bridge.count()


def test_refresh_all_marts_counts_match_models(spark, tmp_root):
    out = os.path.join(tmp_root, "refresh")
    counts = {r["table_name"]: r["row_count"] for r in jobs.refresh_all_marts(spark, data_dir("sf0.001"), out).collect()}
    models = RevenueModels.load(spark, data_dir("sf0.001"))
    assert counts["revenue_schedule"] == models.schedule.count()
    assert counts["monthly_bridge"] == models.monthly_bridge.count()
    assert counts["cohort_report"] == models.cohort_report.count()


def test_staged_batches_are_idempotent(spark, tmp_root):
    sources = scenario(spark)
    path = os.path.join(tmp_root, "staged")
    staged = stage_order_rows(sources.checkouts)
    first = add_batch(staged, path, "b1").count()
    again = add_batch(staged, path, "b1").count()
    other = add_batch(staged, path, "b2").count()
    assert (first, again, other) == (10, 10, 0)
    assert rows(staged_orders(spark, path)) == rows(RevenueModels(sources).orders)


def test_upsert_equals_rebuild(spark, tmp_root):
    sources = scenario(spark)
    cutoff = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    store = os.path.join(tmp_root, "upsert")
    checkouts = sources.checkouts
    merge_checkouts(checkouts.where(F.col("loaded_at") < F.lit(cutoff)), sources, store, "initial")
    for _ in range(2):
        merge_checkouts(checkouts.where(F.col("loaded_at") >= F.lit(cutoff)), sources, store, "late")
    assert rows(stored_schedule(spark, store)) == rows(RevenueModels(sources).schedule)


def test_orders_are_scheduled_once_their_subscription_arrives(spark, tmp_root):
    sources, store = scenario(spark), os.path.join(tmp_root, "late_subscriptions")
    late = sources.subscriptions.select("subscription_id").orderBy("subscription_id").first()[0]
    early = sources.replace(subscriptions=sources.subscriptions.where(F.col("subscription_id") != late))
    merge_checkouts(sources.checkouts, early, store, "1")
    whole = rows(RevenueModels(sources).schedule)
    assert rows(stored_schedule(spark, store)) == rows(RevenueModels(early).schedule) != whole
    for _ in range(2):
        merge_checkouts(sources.checkouts.limit(0), sources, store, "2")
        assert rows(stored_schedule(spark, store)) == whole


def test_a_continuous_stream_can_be_stopped(spark, tmp_root):
    landing = os.path.join(tmp_root, "continuous")
    scenario(spark).checkouts.write.parquet(landing)
    query = streams.stream_clean_orders(spark, landing, os.path.join(tmp_root, "continuous_out"), available_now=False)
    assert query.isActive
    query.stop()
    assert not query.isActive


def _land(spark, frames, landing):
    for i, frame in enumerate(frames):
        frame.coalesce(1).write.mode("append").parquet(landing)
        stamp = 1_700_000_000 + i * 60
        for name in os.listdir(landing):
            full = os.path.join(landing, name)
            if os.path.getmtime(full) > 1_700_000_000 + 10 ** 7:
                os.utime(full, (stamp, stamp))


def test_streams_end_equal_to_batch_models(spark, tmp_root):
    sources = scenario(spark)
    cutoff = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    early = sources.checkouts.where(F.col("loaded_at") < F.lit(cutoff))
    late = sources.checkouts.where(F.col("loaded_at") >= F.lit(cutoff))
    landing = os.path.join(tmp_root, "landing")
    out = os.path.join(tmp_root, "stream_out")
    _land(spark, [early], landing)
    streams.stream_clean_orders(spark, landing, out)
    streams.stream_monthly_bridge(spark, landing, sources, out + "_bridge")
    _land(spark, [late], landing)
    staged = streams.stream_clean_orders(spark, landing, out)
    bridge = streams.stream_monthly_bridge(spark, landing, sources, out + "_bridge")
    models = RevenueModels(sources)
    assert rows(staged) == rows(models.orders)
    assert rows(bridge) == rows(models.monthly_bridge)
    counts = streams.stream_metadata_anomalies(spark, landing, out + "_meta")
    assert counts.where("issue = 'missing_tax'").agg(F.sum("rows")).first()[0] == 1


def test_bridge_state_incremental_batches_match_batch_bridge(spark, tmp_root):
    from mrrkit.streaming.bridge_state import apply_orders, current_bridge

    sources = scenario(spark)
    orders = RevenueModels(sources).orders
    state = os.path.join(tmp_root, "bridge_state")
    # The second batch renews u1 in months the first batch already covers and repeats o1,
    # so the spine stays the same and only u1 is recomputed.
    first = orders.where("order_id <> 'o2'")
    second = orders.where("order_id IN ('o1', 'o2')")
    apply_orders(spark, first, sources, state, "b-0001")
    between = rows(current_bridge(spark, state))
    assert between == rows(RevenueModels(sources.replace(
        checkouts=sources.checkouts.where("order_id <> 'o2'"))).monthly_bridge)
    apply_orders(spark, second.where("order_id = 'o2'"), sources, state, "b-0002")
    apply_orders(spark, second.where("order_id = 'o2'"), sources, state, "b-0002")
    assert rows(current_bridge(spark, state)) == rows(RevenueModels(sources).monthly_bridge)


def test_writes_replace_only_folders_written_by_the_library(spark, tmp_root):
    import pytest

    from mrrkit.sources.tables import write_table

    foreign = os.path.join(tmp_root, "foreign")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "notes.txt"), "w") as handle:
        handle.write("kept")
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(FileExistsError):
        write_table(df, foreign)
    assert open(os.path.join(foreign, "notes.txt")).read() == "kept"
    own = os.path.join(tmp_root, "own")
    write_table(df, own)
    write_table(df.union(df), own)
    assert spark.read.parquet(own).count() == 2

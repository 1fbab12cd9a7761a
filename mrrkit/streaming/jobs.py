"""Streaming jobs: staging, metadata anomaly counts and the monthly bridge, kept current as checkouts land.

With ``available_now`` (the default) a job works off what has landed and returns its stored table. Without it the job
goes on, and its ``StreamingQuery`` is returned, by which it can be watched and stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mrrkit.functions.dates import utc_date
from mrrkit.operators.anomalies import issue_rows, metadata_issue_columns, metadata_issues_sql
from mrrkit.operators.staging import stage_order_rows
from mrrkit.plans.staged_store import add_batch, staged_orders
from mrrkit.sources.raw import RawSources
from mrrkit.sources.schemas import CHECKOUTS_SCHEMA
from mrrkit.sources.tables import read_or_empty, write_table
from mrrkit.streaming.bridge_state import apply_orders


# What one batch takes up unless it is limited by files.
BYTES_PER_TRIGGER = 1 << 30


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Checkout files of the landing folder as a stream, oldest file first.

    A batch takes files up to ``BYTES_PER_TRIGGER``, so the number of batches follows the amount of data, not the number of files
    that a landing is written in; ``max_files_per_trigger`` limits it by files instead.
    """
    limit = ("maxBytesPerTrigger", BYTES_PER_TRIGGER) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(CHECKOUTS_SCHEMA).option(*limit).option("latestFirst", False).parquet(landing_dir)


def run_stream(writer: DataStreamWriter, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Start the stream; with ``available_now`` also wait until it has worked off what has landed."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_clean_orders(spark: SparkSession, landing_dir: str, output_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Stage checkouts as they land into ``<output_dir>/staged_orders``, each distinct row once.

    A row equal to an already staged row adds nothing; a known order id with
    other values is added. Progress is kept in ``<output_dir>/staged_orders_checkpoint``.
    Returns the staged table (after the available input when ``available_now``).
    """
    table = f"{output_dir}/staged_orders"
    rows = stage_order_rows(landing_stream(spark, landing_dir, max_files_per_trigger))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, table, f"stream-{batch_id:08d}")

    query = run_stream(rows.writeStream.foreachBatch(each_batch), f"{output_dir}/staged_orders_checkpoint", available_now)
    return staged_orders(spark, table) if available_now else query


def stream_metadata_anomalies(spark: SparkSession, landing_dir: str, output_dir: str, available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Running counts of metadata issues per landing day, stored after every batch.

    The counts are a streaming aggregation (one ``count_if`` per issue, one
    state row per landing day) whose state lives in the checkpoint; each batch
    replaces the stored table with the current totals, so replays are harmless.
    """
    table = f"{output_dir}/metadata_anomalies"
    stream = landing_stream(spark, landing_dir, max_files_per_trigger)
    day = utc_date("loaded_at", CHECKOUTS_SCHEMA["loaded_at"].dataType).alias("loaded_day")
    flags = metadata_issue_columns("checkout_metadata")
    counts = stream.select(day, "checkout_metadata").groupBy("loaded_day").agg(
        *[F.count_if(flag).alias(name) for name, flag in flags.items()])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_table(issue_rows(batch, ["loaded_day"]), table)

    query = run_stream(counts.writeStream.outputMode("complete").foreachBatch(each_batch),
                       f"{output_dir}/metadata_anomalies_checkpoint", available_now)
    if not available_now:
        return query
    return read_or_empty(spark, table, "loaded_day date, issue string, rows bigint")


def stream_monthly_bridge(spark: SparkSession, landing_dir: str, dimensions: RawSources, output_dir: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Keep ``<output_dir>/monthly_bridge`` equal to the bridge over every checkout seen so far.

    New rows are added to the stored staging table; only the rows that were
    new are folded into the incremental bridge state (see
    :mod:`mrrkit.streaming.bridge_state`), which restates exactly the months
    the touched customers move. ``dimensions`` supplies the subscription,
    user and alias tables as they stand.
    """
    staged = f"{output_dir}/staged_orders"
    bridge_path = f"{output_dir}/monthly_bridge"
    rows = stage_order_rows(landing_stream(spark, landing_dir, max_files_per_trigger))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"stream-{batch_id:08d}"
        fresh = add_batch(batch, staged, tag)
        bridge = apply_orders(spark, fresh, dimensions, f"{output_dir}/bridge_state", tag)
        write_table(bridge, bridge_path)

    query = run_stream(rows.writeStream.foreachBatch(each_batch), f"{output_dir}/monthly_bridge_checkpoint", available_now)
    return spark.read.parquet(bridge_path) if available_now else query


# Reference SQL: after all input has landed, the stored results equal these over the whole checkouts table.
STREAM_METADATA_ANOMALIES_SQL = metadata_issues_sql(by_day=True)

"""Landed orders in files that are merged while others read them.

Landing batches leave many small files. The table at ``store`` has two folders: ``data`` holds the files, and ``lists`` the
numbered lists of those that make up the table. A write puts new files beside the old ones and then stores the next list.
Readers go by the newest complete list, so they see the table before or after a write and never between the two, and a
write that breaks off leaves nothing but files on no list: it is simply run again. One job at a time may write.

Lists have one row per file. They are read by the driver, as Spark does with the files of any table.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mrrkit.functions.dates import month_start, utc_date
from mrrkit.operators.sizing import broadcast_if_small
from mrrkit.operators.staging import CLEAN_ORDER_COLUMNS, stage_order_rows
from mrrkit.plans.order_store import same_row
from mrrkit.session import shared_dir
from mrrkit.sources.tables import matching_paths

TARGET_BYTES = 128 << 20
_ORDERS_DDL = ("order_id string, subscription_id string, order_date date, gross_amount double, currency string, "
               "exchange_rate double, tax_percentage double, landing_day date")
_FILES_DDL = "landing_month date, path string, uri string, bytes long"


def _number(path: str) -> int:
    return int(path.rstrip("/").rpartition("/")[2])


def listed_files(spark: SparkSession, store: str) -> DataFrame:
    """The files that make up the table: landing_month, path, uri (the same in the form that Spark's metadata has) and bytes."""
    complete = [path.rpartition("/")[0] for path in matching_paths(spark, f"{store}/lists/*/_SUCCESS")]
    if not complete:
        return spark.createDataFrame([], _FILES_DDL)
    return spark.read.schema(_FILES_DDL).parquet(max(complete, key=_number))


def _store_list(files: DataFrame, store: str) -> None:
    """Make ``files`` the table; a number that a broken-off write has used isn't used again."""
    last = max(map(_number, matching_paths(files.sparkSession, f"{store}/lists/*")), default=0)
    files.coalesce(1).write.mode("error").parquet(f"{store}/lists/{last + 1}")


def _write_files(orders: DataFrame, store: str, *folders: str) -> DataFrame:
    """Write ``orders`` as new files, none of them with rows of two months or of two values of ``folders``; and list them."""
    folder = f"{store}/data/{uuid.uuid4().hex}"
    (orders.withColumn("month", month_start("landing_day")).write.partitionBy("month", *folders).parquet(folder))
    return (orders.sparkSession.read.format("binaryFile").option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.parquet").load(folder)
            .select(F.regexp_extract("path", "/month=([0-9-]+)/", 1).cast("date").alias("landing_month"), "path",
                    F.col("_metadata.file_path").alias("uri"), F.col("length").alias("bytes")))


def _read_files(spark: SparkSession, files: list[Row]) -> DataFrame:
    if not files:
        return spark.createDataFrame([], _ORDERS_DDL)
    return spark.read.schema(_ORDERS_DDL).parquet(*[f.path for f in files])


def landed_orders(spark: SparkSession, store: str) -> DataFrame:
    """The staged orders with the day on which each of them landed first, as the table stands now."""
    return _read_files(spark, listed_files(spark, store).select("path").collect())


def land_orders(checkouts: DataFrame, store: str) -> None:
    """Add the staged rows of ``checkouts`` that the table doesn't have yet, in files of one landing day each."""
    spark = checkouts.sparkSession
    shared_dir(spark)
    day = utc_date("loaded_at", checkouts.schema["loaded_at"].dataType)
    rows = (stage_order_rows(checkouts, "loaded_at").withColumn("landing_day", day)
            .groupBy(*CLEAN_ORDER_COLUMNS).agg(F.min("landing_day").alias("landing_day")))
    files = listed_files(spark, store)
    if not files.isEmpty():
        known = landed_orders(spark, store)
        rows = rows.join(known, same_row(rows, known, CLEAN_ORDER_COLUMNS), "left_anti")
    rows = rows.withColumn("day", F.col("landing_day"))
    # Small days share a task and large ones are split, which a plain repartition by day would not do.
    _store_list(files.unionByName(_write_files(rows.hint("rebalance", "day"), store, "day")), store)


def files_to_merge(files: list[Row], target_bytes: int) -> list[list[Row]]:
    """Groups of two or more files of a month that fit ``target_bytes`` together.

    Files are taken from the smallest up, and a group is closed by the first one that no longer fits. No two of the
    groups, or of the files left alone, fit together then.
    """
    months = defaultdict(list)
    for file in files:
        months[file.landing_month].append(file)
    groups: list[list[Row]] = []
    for own in months.values():
        size = target_bytes + 1
        for file in sorted(own, key=lambda f: (f.bytes, f.path)):
            if size + file.bytes > target_bytes:
                groups.append([])
                size = 0
            groups[-1].append(file)
            size += file.bytes
    return [group for group in groups if len(group) > 1]


def compact_landed_orders(spark: SparkSession, store: str, target_bytes: int = TARGET_BYTES) -> None:
    """Merge files until no month has two that would fit ``target_bytes`` together; without such files nothing is written.

    Only files that are merged are read. Merged files are smaller than their parts, so a few more merges may follow. The
    old files stay for readers that began before, see ``superseded_files``.
    """
    while groups := files_to_merge(listed_files(spark, store).collect(), target_bytes):
        merged = [file for group in groups for file in group]
        places = spark.createDataFrame([(file.uri, n) for n, group in enumerate(groups) for file in group], "uri string, part int")
        rows = (_read_files(spark, merged).select("*", F.col("_metadata.file_path").alias("uri"))
                .join(broadcast_if_small(places), "uri").drop("uri").repartition(len(groups), "part"))
        left = listed_files(spark, store).join(broadcast_if_small(places), "uri", "left_anti")
        _store_list(left.unionByName(_write_files(rows, store, "part")), store)


def superseded_files(spark: SparkSession, store: str) -> list[str]:
    """Data files that the table no longer needs; they may be removed once no reader has an older list."""
    current = {row.path for row in listed_files(spark, store).select("path").collect()}
    held = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{store}/data").select("path")
    return sorted(row.path for row in held.collect() if row.path not in current and row.path.endswith(".parquet"))

"""The stored staging table that incremental jobs add new checkouts to.

Layout: Parquet partitioned by ``batch`` (the load that added the rows) and
``order_month``. Adding a batch:

1. stages and de-duplicates the new rows;
2. drops those already stored by an earlier batch (a null-safe anti join over
   all seven staged columns, reading only the order months the new rows touch);
3. writes the rest into this batch's partitions with dynamic partition
   overwrite.

Running the same batch again rewrites the same partitions with the same rows,
so a retried load or a restarted stream neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mrrkit.functions.dates import month_start
from mrrkit.operators.staging import CLEAN_ORDER_COLUMNS
from mrrkit.session import shared_dir
from mrrkit.sources.tables import read_or_empty, write_partitions

STAGED_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("subscription_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("gross_amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("exchange_rate", T.DoubleType()),
    T.StructField("tax_percentage", T.DoubleType()),
    T.StructField("batch", T.StringType()),
    T.StructField("order_month", T.DateType()),
])


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """All stored staged rows (with their batch and order month), or an empty frame before the first batch."""
    return read_or_empty(spark, path, STAGED_SCHEMA)


def staged_orders(spark: SparkSession, path: str) -> DataFrame:
    """The stored staged orders with the seven staged columns."""
    return read_staged(spark, path).select(*CLEAN_ORDER_COLUMNS)


def add_batch(rows: DataFrame, path: str, batch: str) -> DataFrame:
    """Store the staged ``rows`` not yet stored under ``batch``; returns the rows that were new.

    ``rows`` are staged checkout rows (seven columns) and may repeat. The
    returned frame is checkpointed into the shared folder before the write,
    so it does not re-read the table it was written to.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    new = rows.select(*CLEAN_ORDER_COLUMNS).distinct().withColumn("order_month", month_start("order_date"))
    months = [r[0] for r in new.select("order_month").distinct().collect()]
    stored = read_staged(spark, path).where(F.col("batch") != F.lit(batch))
    wanted = F.col("order_month").isin([m for m in months if m is not None])
    if any(m is None for m in months):
        wanted = wanted | F.col("order_month").isNull()
    stored = stored.where(wanted)
    same = None
    for c in CLEAN_ORDER_COLUMNS + ["order_month"]:
        cond = new[c].eqNullSafe(stored[c])
        same = cond if same is None else same & cond
    fresh = new.join(stored, same, "left_anti").checkpoint(eager=True)
    write_partitions(fresh.withColumn("batch", F.lit(batch)).select(*[f.name for f in STAGED_SCHEMA.fields]),
                     path, ["batch", "order_month"], gather=["order_month"])
    return fresh.select(*CLEAN_ORDER_COLUMNS)

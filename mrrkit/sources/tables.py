"""Stored tables: full-refresh writes, batch-partition writes, reads and temporary views.

A folder written here has a marker file beside it, named after it and put there
before the first write (Spark skips files that start with ``_`` when reading). A
later write may replace a folder only if it has that marker, i.e. only if this
library wrote it; any other existing folder is left alone and the write fails. An
overwrite that breaks off leaves the marker, so it can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MARKER = "_MRRKIT_TABLE"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that a path pattern with ``*`` matches."""
    fs, p, _ = _fs_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(p) or []]


def _marker(p, jvm):
    return jvm.org.apache.hadoop.fs.Path(p.getParent(), f"{MARKER}.{p.getName()}")


def _guard(spark: SparkSession, path: str) -> None:
    """Refuse to replace an existing folder that this library did not write."""
    fs, p, jvm = _fs_path(spark, path)
    if fs.exists(p) and not fs.exists(_marker(p, jvm)):
        raise FileExistsError(f"{path} exists and was not written by mrrkit; refusing to replace it")


def _mark(spark: SparkSession, path: str) -> None:
    fs, p, jvm = _fs_path(spark, path)
    fs.create(_marker(p, jvm), True).close()


def _save(spark: SparkSession, writer: DataFrameWriter, path: str, fmt: str) -> str:
    _guard(spark, path)
    _mark(spark, path)
    writer.format(fmt).save(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet",
                options: dict | None = None) -> str:
    """Store a result, replacing any earlier version written by this library (full refresh)."""
    writer = df.write.mode("overwrite").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _save(df.sparkSession, writer, path, fmt)


def write_partitions(df: DataFrame, path: str, partition_by: list[str], gather: list[str] | None = None) -> str:
    """Store ``df`` replacing only the partitions it contains (dynamic partition overwrite).

    Used for batch-keyed tables: rewriting a batch replaces that batch's
    partitions and leaves every other batch untouched. Without ``gather`` every
    task writes a file into each folder it has rows for. With it the rows are
    brought together by those columns first, so that a folder gets few files;
    Spark splits what is too large for one task.
    """
    if gather:
        df = df.hint("rebalance", *[F.col(c) for c in gather])
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by))
    return _save(df.sparkSession, writer, path, "parquet")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored table."""
    return spark.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Scan a stored table, or give no rows where nothing is stored yet; any other fault is raised."""
    fs, p, _ = _fs_path(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(p) else spark.createDataFrame([], schema)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df

"""Spark session settings and the shared working folder.

The settings below are the ones the jobs rely on:

* AQE on, with skew-join splitting: the checkout fact table can hold a single
  subscription in a third of its rows, and AQE splits that partition at run time.
* Timestamps are turned into dates on UTC; the functions in
  :mod:`mrrkit.functions.dates` do that explicitly, the session zone is UTC only
  so that displayed values agree with them.
* The Spark UI is off: batch jobs open no web server.
* Checkpoint files are cleaned once unreferenced.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoints of intermediate results (streaming batches, multi-pass reports) are removed by Spark
    # once nothing refers to them, so the shared folder does not grow with every run.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "mrrkit",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stored tables and streaming state.

    It is the folder named by ``spark.checkpoint.dir``. A local session that has
    none gets a fresh temporary folder (local mode has one machine, so a local
    folder is shared by every task); any other session must configure it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = sc.getConf().get("spark.checkpoint.dir")
        if configured:
            sc.setCheckpointDir(configured)
            current = sc.getCheckpointDir()
    if current is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mrrkit-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")

"""Scanning the raw sources."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mrrkit.sources.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, location: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Scan one source table with a declared schema.

    ``location`` is a path, or ``table:<name>`` for a catalog table.
    """
    if location.startswith("table:"):
        return spark.read.table(location[len("table:"):])
    return spark.read.format(fmt).schema(schema).load(location)


@dataclass(frozen=True)
class RawSources:
    """The four raw inputs of the revenue jobs."""

    checkouts: DataFrame
    subscriptions: DataFrame
    app_users: DataFrame
    country_aliases: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str) -> "RawSources":
        """Read ``<source_dir>/<name>.parquet`` for each source, with declared schemas."""
        base = source_dir.rstrip("/")
        tables = {name: read_source(spark, f"{base}/{name}.parquet", schema) for name, schema in SOURCE_SCHEMAS.items()}
        return cls(**tables)

    def replace(self, **changes: DataFrame) -> "RawSources":
        """A copy with some inputs swapped (for example checkouts up to a cutoff)."""
        values = {"checkouts": self.checkouts, "subscriptions": self.subscriptions, "app_users": self.app_users,
                  "country_aliases": self.country_aliases}
        values.update(changes)
        return RawSources(**values)

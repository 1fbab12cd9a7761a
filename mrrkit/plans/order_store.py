"""Stored tables that keep all rows of an order together, so that a merge rewrites only what it touches.

Rows are partitioned by ``home``, the month in which the first row of their order landed. Later rows of the order join
it there, whenever they land. A merge looks up the homes of its orders by reading two columns, and rewrites those months
alone: corrections arrive within weeks, so old months stay as they are however long the history grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from mrrkit.functions.dates import month_start, utc_date
from mrrkit.sources.tables import write_partitions


def landing_month(loaded_at: str, dtype: DataType) -> Column:
    """The UTC month of a landing time; rows without one count as landed in year 1."""
    return F.coalesce(month_start(utc_date(loaded_at, dtype)), F.make_date(F.lit(1), F.lit(1), F.lit(1)))


def same_row(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
    """Whether two rows agree in ``columns``, null with null."""
    out = a[columns[0]].eqNullSafe(b[columns[0]])
    for c in columns[1:]:
        out = out & a[c].eqNullSafe(b[c])
    return out


def with_touched_months(new: DataFrame, stored: DataFrame) -> tuple[DataFrame, list]:
    """The ``new`` rows, moved to their orders' homes, with all ``stored`` rows of those months; and the months.

    Both frames have order_id, home and the same other columns. An order that is stored already keeps its home.
    """
    ids = new.select("order_id").distinct()
    known = stored.join(ids, stored["order_id"].eqNullSafe(ids["order_id"]), "left_semi")
    homes = (known.select("order_id", F.struct(F.lit(0).alias("new"), "home").alias("place"))
             .unionByName(new.select("order_id", F.struct(F.lit(1).alias("new"), "home").alias("place")))
             .groupBy("order_id").agg(F.min("place")["home"].alias("home")))
    rest = new.drop("home")
    placed = rest.join(homes, rest["order_id"].eqNullSafe(homes["order_id"])).select(*[rest[c] for c in rest.columns], "home")
    placed = placed.checkpoint()
    months = [r.home for r in placed.select("home").distinct().collect()]  # at most the months of the calendar
    return placed.unionByName(stored.where(F.col("home").isin(months))), months


def replace_months(rows: DataFrame, stored: DataFrame, path: str, months: list) -> None:
    """Store ``rows`` as all that the table at ``path`` has in ``months``, also where none are left.

    ``stored`` is the table as it was. ``rows`` must not read it any more.
    """
    left = stored.where(F.col("home").isin(months)).select("home").distinct().subtract(rows.select("home").distinct())
    emptied = [r.home for r in left.collect()]
    write_partitions(rows, path, ["home"], gather=["home"])
    for month in emptied:
        rows.drop("home").limit(0).write.mode("overwrite").parquet(f"{path}/home={month}")

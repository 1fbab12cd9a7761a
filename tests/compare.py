"""Order-insensitive comparison of a Spark result with rows from the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def canonical(value, digits: int = 6):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits) + 0.0
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return canonical(value.item(), digits)
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v, digits) for v in value)
    return value


def canonical_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(canonical(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.sql(sql).fetchall()


def diff(spark_result, duck_result, digits: int = 6, limit: int = 8) -> list:
    """Rows present in one side only, as (side, row) pairs; empty when the multisets agree."""
    a = canonical_rows(spark_result, digits)
    b = canonical_rows(duck_result, digits)
    out = [("spark", r) for r in (a - b).elements()] + [("sql", r) for r in (b - a).elements()]
    return sorted(out, key=repr)[:limit]

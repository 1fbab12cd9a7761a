"""Composition of the reference SQL used to test the operators.

Each operator module keeps the SQL for what it computes as named common table
expressions. A full statement is the chain of expressions it needs followed by
a final select; this module joins the pieces.
"""

from __future__ import annotations


def with_ctes(*parts: str, select: str) -> str:
    """``WITH part1, part2, ... select``; each part is ``name AS (...)``."""
    body = ",\n".join(p.strip().rstrip(",") for p in parts if p.strip())
    return f"WITH {body}\n{select.strip()}"


# Rounding to two places as the operators do it: scale, round half away from zero, unscale.
def r2(expr: str) -> str:
    return f"(round(({expr}) * 100) / 100)"


# UTC calendar date of a zoned timestamp, independent of the session time zone.
def utc_day(expr: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({expr}) / 86400000000.0) AS INTEGER))"

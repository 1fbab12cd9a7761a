"""Money arithmetic.

Amounts are doubles in public columns. Rounding to cents is always done as
``round(x * 100) / 100`` (halves away from zero on the scaled value), and sums of
already-rounded amounts are taken over integer cents, so that results do not
depend on the order in which a distributed sum adds its partial results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TERM_MONTHS = 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_revenue(gross: Column | str, tax: Column | str, rate: Column | str) -> Column:
    """Gross amount without tax, converted to EUR: ``(gross / (1 + tax)) * rate``.

    ``tax`` is a fraction (0.19 means 19 %). Any null operand gives null, and so does a tax of -1.
    """
    return F.try_divide(_col(gross), F.lit(1.0) + _col(tax)) * _col(rate)


def monthly_revenue(net: Column | str, term_months: int = DEFAULT_TERM_MONTHS) -> Column:
    """Net revenue of a term spread evenly over its months, unrounded."""
    if term_months < 1:
        raise ValueError("term_months must be at least 1")
    return _col(net) / F.lit(float(term_months))


def cents(amount: Column | str) -> Column:
    """An amount rounded to whole cents, as a bigint; null where it is no number that fits."""
    return F.round(_col(amount) * F.lit(100.0), 0).try_cast("long")


def from_cents(value: Column | str) -> Column:
    """Integer cents back to a double amount."""
    return _col(value).cast("double") / F.lit(100.0)


def round2(amount: Column | str) -> Column:
    """An amount rounded to two decimal places, as a double."""
    return F.round(_col(amount) * F.lit(100.0), 0) / F.lit(100.0)


def ratio_percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100`` rounded to 2 places; null when the denominator is 0 or null."""
    d = _col(denominator)
    return F.when(d != 0, round2(_col(numerator) / d * F.lit(100.0)))

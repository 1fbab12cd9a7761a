"""Date helpers: UTC calendar dates, month starts and whole-month differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000

# The only accepted text form of a signup date: two-digit day, two-digit month, four-digit year.
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
DAY_MONTH_YEAR_FORMAT = "dd-MM-yyyy"


def utc_date(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone.

    A zoned timestamp is an instant; its UTC day is the floor of its epoch
    microseconds divided by a day. A timestamp without zone is already a wall
    clock reading and is cast directly. Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (T.TimestampNTZType, T.DateType)):
        return c.cast("date")
    days = F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(col: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def add_months(col: Column | str, months: Column | int) -> Column:
    """Shift a date by whole months."""
    c = F.col(col) if isinstance(col, str) else col
    return F.add_months(c, months if isinstance(months, Column) else F.lit(months))


def months_between_whole(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` as a bigint.

    Counts month boundaries (year * 12 + month), which is exact for month
    starts and matches a month-part date difference for any dates.
    """
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("long")


def parse_day_month_year(col: Column | str, date_format: str = DAY_MONTH_YEAR_FORMAT) -> Column:
    """Parse date text in ``date_format`` (default ``dd-MM-yyyy``); null for null, another form or an impossible date.

    For the default format the text must also have exactly two day digits, two
    month digits and four year digits.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_date(c, date_format)
    if date_format == DAY_MONTH_YEAR_FORMAT:
        return F.when(c.rlike(DAY_MONTH_YEAR_PATTERN), parsed)
    return parsed

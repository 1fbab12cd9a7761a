"""Column functions: UTC dates whatever the session zone, month arithmetic, rounding and ratios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mrrkit.functions import cents, from_cents, month_start, months_between_whole, ratio_percentage, round2, utc_date


def test_utc_date_ignores_session_time_zone(spark):
    late = dt.datetime(2024, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(late,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(utc_date("t", df.schema["t"].dataType)).first()[0] == dt.date(2024, 1, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_month_helpers(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 31), dt.date(2024, 2, 1))], "a date, b date")
    row = df.select(month_start("a"), months_between_whole("b", "a"), months_between_whole("a", "b")).first()
    assert tuple(row) == (dt.date(2023, 1, 1), 13, -13)


def test_rounding_and_ratios(spark):
    # 1.005 * 100 is 100.49999999999999 as a double (rounds down); -2.675 * 100 is exactly -267.5 (half away from
    # zero); 8.325 * 100 is 832.4999999999999.
    df = spark.createDataFrame([(100.0 / 12, 1.005, -2.675, 8.325, 3.0, 0.0)],
                               "a double, b double, c double, d double, n double, z double")
    row = df.select(round2("a"), cents("b"), cents("c"), cents("d"), from_cents(F.lit(835)), ratio_percentage("n", "z"),
                    ratio_percentage("n", F.lit(8.0))).first()
    assert tuple(row) == (8.33, 100, -268, 832, 8.35, None, 37.5)

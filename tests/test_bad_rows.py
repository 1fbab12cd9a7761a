"""Rows that aren't as they should be: metadata that is nearly JSON, taxes of -1, amounts that aren't numbers."""

from __future__ import annotations

import datetime as dt

import pytest

from mrrkit.operators.anomalies import metadata_anomalies
from mrrkit.operators.staging import clean_orders
from mrrkit.functions.metadata import is_json
from mrrkit.functions.money import cents, net_revenue
from mrrkit.sources.tables import read_table, write_table

# Made-up metadata texts: the text, whether it is valid JSON, and the exchange rate to be read.
TEXTS = [
    ('{"currency": "EUR", "exchange_rate": 1.5}', True, 1.5),
    ('{"currency": "EUR", "exchange_rate": "1.5"}', True, 1.5),
    ('{"exchange_rate": "1.5d"}', True, None),
    ('{"exchange_rate": "NaN"}', True, None),
    ('{"exchange_rate": NaN}', False, None),
    ("{'exchange_rate': 1.5}", False, None),
    ('{"exchange_rate": 1.5} more', False, None),
    ('{"exchange_rate": 1.5}, {"exchange_rate": 2}', False, None),
    ('{"exchange_rate": 1.5', False, None),
    ("", False, None),
    (None, False, None),
]


def _checkouts(spark):
    when = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(f"o{i}", "s", when, 1.0, text, when) for i, (text, *_) in enumerate(TEXTS)],
                                 "order_id string, subscription_id string, order_date timestamp, gross_amount double,"
                                 "checkout_metadata string, loaded_at timestamp")


def test_only_json_is_read(spark):
    rates = {r.order_id: r.exchange_rate for r in clean_orders(_checkouts(spark)).collect()}
    assert rates == {f"o{i}": rate for i, (_, _, rate) in enumerate(TEXTS)}


def test_only_json_counts_as_valid(spark):
    rows = _checkouts(spark).select("order_id", is_json("checkout_metadata").alias("valid")).collect()
    assert {r.order_id: r.valid for r in rows} == {f"o{i}": valid for i, (_, valid, _) in enumerate(TEXTS)}
    issues = {r.issue: r.rows for r in metadata_anomalies(_checkouts(spark)).collect()}
    assert issues["invalid_json"] == sum(not valid for _, valid, _ in TEXTS)
    assert issues["quoted_exchange_rate"] == 1


def test_amounts_that_cannot_be_worked_out_are_null(spark):
    rows = spark.createDataFrame([(1, 10.0, -1.0), (2, float("nan"), 0.0), (3, 11.9, 0.19)], "i int, gross double, tax double")
    got = rows.select("i", cents(net_revenue("gross", "tax", "tax")).alias("c")).orderBy("i").collect()
    assert [r.c for r in got] == [None, None, 190]


def test_a_write_that_broke_off_can_be_repeated(spark, tmp_root):
    path = f"{tmp_root}/repeated"
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        write_table(spark.range(3).selectExpr("if(id = 2, raise_error('made to fail'), id) as id"), path)
    write_table(spark.range(5), path)
    assert read_table(spark, path).count() == 5

"""Merging the files of landed orders: sizes, readers during a run, and runs that break off."""

from __future__ import annotations

import os
import uuid
from itertools import combinations

import pytest
from pyspark.sql import Row

from mrrkit.operators.staging import CLEAN_ORDER_COLUMNS, clean_orders
from mrrkit.plans import landed_orders as landed
from mrrkit.sources.raw import RawSources
from tests.compare import canonical_rows
from tests.conftest import data_dir


def rows(df):
    return canonical_rows([tuple(r) for r in df.select(*CLEAN_ORDER_COLUMNS).collect()])


@pytest.fixture
def store(tmp_root):
    return os.path.join(tmp_root, f"landed orders {uuid.uuid4().hex}")


@pytest.mark.parametrize("sizes", [[], [5], [5, 5], [6, 5], [1, 1, 1, 9, 9, 9], [3, 3, 3, 3, 3, 4, 4, 11, 25]])
def test_no_two_groups_fit_together(sizes):
    files = [Row(landing_month=month, path=f"{month}-{i}", bytes=size) for month in (1, 2) for i, size in enumerate(sizes)]
    groups = landed.files_to_merge(files, 10)
    grouped = {file.path for group in groups for file in group}
    for month in (1, 2):
        left = [sum(f.bytes for f in group) for group in groups if {f.landing_month for f in group} == {month}]
        left += [f.bytes for f in files if f.landing_month == month and f.path not in grouped]
        assert all(a + b > 10 for a, b in combinations(left, 2)) and sum(left) == sum(sizes)
    assert all(sum(f.bytes for f in group) <= 10 and len({f.landing_month for f in group}) == 1 for group in groups)


def test_merging_keeps_all_rows_and_settles(spark, store):
    checkouts = RawSources.load(spark, data_dir("odd")).checkouts
    landed.land_orders(checkouts, store)
    reader = landed.landed_orders(spark, store)  # began before the merge
    before = landed.listed_files(spark, store).collect()
    target = 12_000
    landed.compact_landed_orders(spark, store, target)
    after = landed.listed_files(spark, store).collect()
    expected = rows(clean_orders(checkouts))
    assert rows(reader) == rows(landed.landed_orders(spark, store)) == expected
    assert len(after) < len(before)
    assert not landed.files_to_merge(after, target)
    assert {f.path for f in before} - {f.path for f in after} <= set(landed.superseded_files(spark, store))
    landed.compact_landed_orders(spark, store, target)
    landed.land_orders(checkouts, store)  # the same rows again
    assert landed.listed_files(spark, store).collect() == after


def test_a_merge_that_breaks_off_can_be_repeated(spark, store, monkeypatch):
    checkouts = RawSources.load(spark, data_dir("sf0.001")).checkouts
    landed.land_orders(checkouts.where("order_id < '8'"), store)
    landed.land_orders(checkouts, store)
    before = landed.listed_files(spark, store).collect()

    def breaks(files, store):
        os.makedirs(f"{store}/lists/3")  # a list that was begun and never completed
        raise RuntimeError("lost")

    with monkeypatch.context() as broken:
        broken.setattr(landed, "_store_list", breaks)
        with pytest.raises(RuntimeError):
            landed.compact_landed_orders(spark, store)
    assert landed.listed_files(spark, store).collect() == before
    assert rows(landed.landed_orders(spark, store)) == rows(clean_orders(checkouts))
    landed.compact_landed_orders(spark, store)
    months = [f.landing_month for f in landed.listed_files(spark, store).collect()]
    assert len(months) == len(set(months)) < len(before)
    assert rows(landed.landed_orders(spark, store)) == rows(clean_orders(checkouts))

"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from mrrkit.llm.metric_search import largest_inner_products
from mrrkit.llm.permutation_search import nearest_by_cosine

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors() -> dict:
    """Clustered vectors, with one that occurs 40 times."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 16))
    found = (centres[rng.integers(0, 6, 1500)] + 0.4 * rng.normal(size=(1500, 16))).astype(np.float32)
    found[100:140] = found[100]
    return dict(enumerate(found))


def table(spark, vectors: dict):
    odd = [(2000, None), (2050, [float("nan")] * 16), (2100, [None] + [1.0] * 15), (2150, []), (None, [1.0] * 16)]
    return spark.createDataFrame([(i, v if v is None else [x if x is None else float(x) for x in v], "x")
                                  for i, v in [*vectors.items(), *odd]], SCHEMA)


def test_exact_search_finds_the_best(spark, vectors):
    ids, whole = np.array([*vectors]), np.floor(256 * np.array([*vectors.values()], dtype=float))
    expected = []
    for query in ids[ids % 50 == 0]:
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((ids, -scores)) if i != query][:5]
        expected += [(query, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    got = largest_inner_products(table(spark, vectors)).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == expected


def test_approximate_search_finds_most(spark, vectors):
    ids, whole = np.array([*vectors]), np.array([*vectors.values()], dtype=float)
    whole /= np.linalg.norm(whole, axis=1)[:, None]
    got: dict = {}
    for r in nearest_by_cosine(table(spark, vectors)).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
        assert abs(r.score - whole[r.query_id] @ whole[r.vec_id]) < 1e-9
    hits = 0
    for query in ids[ids % 50 == 0]:
        scores = np.round(whole @ whole[query], 12)
        hits += len(got[query] & set([i for i in np.lexsort((ids, -scores)) if i != query][:5]))
    assert hits >= 0.9 * 5 * len(got)


def test_few_and_no_vectors(spark, vectors):
    few = table(spark, {i: vectors[i] for i in range(3)})
    for search in (largest_inner_products, nearest_by_cosine):
        assert search(few).count() == 2
        assert search(few.where("false")).count() == 0

"""Clusters against a plain version that measures every centroid, on made-up vectors."""

from __future__ import annotations

import math
import random
from hashlib import sha256

from mrrkit.llm.centroid_clusters import cluster_vectors


def plain(rows: list, clusters: int, rounds: int, width: int) -> list:
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
             if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(whole, key=lambda r: (sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(v: list) -> tuple:
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        at = [nearest(v)[1] for _, v in whole]
        for c in set(at):
            own = [v for (_, v), a in zip(whole, at) if a == c]
            centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *nearest(v)[::-1]) for i, v in whole]
    inertia = [sum(d for _, a, d in found if a == c) for c in range(clusters)]
    names = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), names[c]) for i, c, d in found)


def test_clusters_match_the_plain_version(spark):
    rng = random.Random(7)
    rows: list = [(i, [rng.gauss(i % 5, 0.7) for _ in range(6)]) for i in range(400)]
    rows += [(i, rows[3][1]) for i in range(400, 440)] + [rows[5]] * 3  # ties and repeated rows
    rows += [(900, None), (901, []), (902, [1.0] * 5), (903, [None] + [1.0] * 5), (904, [float("nan")] * 6), (905, [float("inf")] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string")
    found = cluster_vectors(table, clusters=7, rounds=4, width=6)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, 7, 4, 6)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(i, [float(i)] * 64) for i in range(3)], "vec_id long, embedding array<float>")
    assert sorted((r.cluster, r.distance) for r in cluster_vectors(table).collect()) == [(0, 0), (1, 0), (2, 0)]
    assert cluster_vectors(table.where("false")).count() == 0

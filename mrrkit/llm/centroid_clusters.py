"""Clusters of embeddings around centroids, assigned by Orchard's search and computed in whole numbers.

Every component x becomes floor(1024 * x), so that sums, means and distances are exact and don't depend on how the rows
are spread. Each round assigns all vectors and then moves every centroid to the mean of its vectors; what a round sends
to the driver is one sum for each centroid and component.

Orchard's search starts at one centroid and walks along its neighbours, nearest first. As soon as a neighbour is closer
to the vector, the walk goes on along that centroid's list, without measuring a centroid twice. By the triangle inequality it may stop
at the first neighbour that is strictly more than twice as far from the current centroid as the vector is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.shared import map_batches, stored

CLUSTERS, ROUNDS, SEED = 8, 10, 3
SCALE, WIDTH = 1024, 64


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances along the last axis."""
    return ((x - y) ** 2).sum(axis=-1)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid (ties: the smallest) and the squared distance.

    All vectors of a batch walk at the same time; each step measures one centroid for every vector still on its way.
    """
    between = squared(centroids[:, None], centroids[None])
    lists = np.argsort(between, axis=1, kind="stable")
    half = -(-between // 4)  # the square of half the distance
    at = np.zeros(len(vectors), dtype=np.int64)
    least = squared(vectors, centroids[0])
    place = np.zeros(len(vectors), dtype=np.int64)
    seen = np.zeros((len(vectors), len(centroids)), dtype=bool)
    seen[:, 0] = True
    active = np.arange(len(vectors))
    while len(active := active[place[active] < len(centroids)]):
        other = lists[at[active], place[active]]
        on = half[at[active], other] <= least[active]
        active, other = active[on], other[on]
        place[active] += 1
        new = ~seen[active, other]
        rows, other = active[new], other[new]
        seen[rows, other] = True
        distance = squared(vectors[rows], centroids[other])
        closer = (distance < least[rows]) | ((distance == least[rows]) & (other < at[rows]))
        rows = rows[closer]
        at[rows], least[rows], place[rows] = other[closer], distance[closer], 0
    return at, least


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each cluster of a batch: its number, how many vectors it has, and their sum by component."""
    for batch in batches:
        vectors = _vectors(batch)
        cluster, _ = nearest_centroids(vectors, centroids)
        found = np.unique(cluster)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(found, pa.int32()),
            "n": pa.array(np.bincount(cluster)[found], pa.int64()),
            "total": pa.array([vectors[cluster == c].sum(axis=0) for c in found], pa.list_(pa.int64())),
        })


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cluster, distance = nearest_centroids(_vectors(batch), centroids)
        yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "cluster": pa.array(cluster, pa.int32()),
                                          "distance": pa.array(distance, pa.int64())})


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the floored means of their vectors; one without vectors stays."""
    parts = map_batches(vectors, partial(_sums, centroids=centroids), "cluster int, n long, total array<long>")
    whole = "decimal(38,0)"
    total = (parts.select("cluster", "n", F.posexplode("total").alias("i", "x")).groupBy("cluster", "i")
             .agg(F.sum(F.col("x").cast(whole)).alias("total"), F.sum(F.col("n").cast(whole)).alias("n")))
    out = centroids.copy()
    for row in total.collect():  # clusters times components
        out[row.cluster, row.i] = int(row.total) // int(row.n)
    return out


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                    width: int = WIDTH) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 for each row of ``embeddings``.

    Vectors take part if they have exactly ``width`` components, all of them finite numbers, and a vec_id; rows that repeat a
    vec_id or a vector count as often as they occur. The first centroids are the vectors whose ``seed:vec_id`` has the
    smallest SHA-256. With fewer vectors than clusters every vector starts one; without vectors there are no
    rows. ``distance`` is squared, and both inertias sum it, over the cluster and over all. Distances are exact for
    components below 2 ** 17. Other columns are ignored.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    vectors = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("v"))
               .where(F.col("vec_id").isNotNull() & (F.size("v") == width) & finite)
               .withColumn("v", F.transform("v", lambda c: F.floor(c * SCALE).cast("long"))))
    vectors = stored(vectors, "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order, "v").limit(clusters).collect()
    centroids = np.array([r.v for r in first], dtype=np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        before, centroids = centroids, _moved(vectors, centroids)
        if (before == centroids).all():
            break

    schema = "vec_id long, cluster int, distance long"
    assigned = map_batches(vectors, partial(_assigned, centroids=centroids), schema) if first else vectors.select(
        "vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    assigned = stored(assigned, "clusters")
    sums = {r.cluster: int(r.s) for r in
            assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    about = [(i, sums.get(i, 0), sum(sums.values()), sha256(",".join(map(str, c)).encode()).hexdigest())
             for i, c in enumerate(centroids.tolist())]
    about = vectors.sparkSession.createDataFrame(
        about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(about), "cluster")  # one row for each cluster
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))

"""Exact search for the largest inner products, in a metric tree of pages.

Vectors are whole numbers: floor(``SCALE`` * x) of each component. A page holds vectors near a routing vector p, with
the page's covering radius r and each vector's distance to p. For a query q, no vector x of the page scores more than
q.p + |q| r, nor more than q.p + |q| d(x, p): the triangle inequality with the stored distances says what needs no look.

The top level of the tree is shared: up to ``ROUTES`` routing vectors divide all vectors among the tasks, and large
groups are split. A query first searches the group with the highest bound. The score of its k-th best then decides
which other groups can still hold anything better. Within a group, pages are searched best bound first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.shared import checkpointed, map_batches
from mrrkit.llm.vectors import best, first_copies, matrix, meet, sample, spread, usable, widest

SCALE = 256
#: Routing vectors of the top level, a bounded sample; vectors in a task's group; vectors in a page; queries in a block.
ROUTES, GROUP, PAGE, BLOCK = 64, 8192, 128, 4096


class Page:
    """Vectors around a routing vector, farthest from it first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, route: np.ndarray):
        distance = np.sqrt(((vectors - route) ** 2).sum(axis=1))
        order = np.argsort(-distance, kind="stable")
        self.route, self.ids, self.vectors, self.distance = route, ids[order], vectors[order], distance[order]
        self.radius = self.distance[0]


def pages(ids: np.ndarray, vectors: np.ndarray) -> list[Page]:
    """Halve a group around two vectors that lie far apart, until its parts fit a page."""
    waiting, out = [(ids, vectors)], []
    while waiting:
        ids, vectors = waiting.pop()
        middle = vectors.mean(axis=0)
        if len(ids) > PAGE:
            a = vectors[((vectors - middle) ** 2).sum(axis=1).argmax()]
            b = vectors[((vectors - a) ** 2).sum(axis=1).argmax()]
            near = vectors @ (a - b) > (a @ a - b @ b) / 2
            if not 0 < near.sum() < len(ids):  # all are equal
                near = np.arange(len(ids)) % 2 == 0
            waiting += [(ids[near], vectors[near]), (ids[~near], vectors[~near])]
        else:
            out.append(Page(ids, vectors, middle))
    return out


def search_pages(tree: list[Page], query_id: int, query: np.ndarray, k: int, least: float) -> list[tuple[int, int]]:
    """The (score, vec_id) of the query's k best vectors that score ``least`` or more; ties go to the smaller id."""
    length = float(np.sqrt(query @ query))
    at_route = np.array([page.route @ query for page in tree])
    # A whole unit of slack: scores are whole numbers, bounds are rounded.
    bounds = at_route + length * np.array([page.radius for page in tree]) + 1
    found: list[tuple[int, int]] = []
    for i in np.argsort(-bounds):
        if bounds[i] < least:
            break
        page = tree[i]
        reach = np.searchsorted(-page.distance, -(least - 1 - at_route[i]) / max(length, 1e-9), "right") \
            if np.isfinite(least) else len(page.ids)
        scores = page.vectors[:reach] @ query
        chosen = np.flatnonzero((scores >= least) & (page.ids[:reach] != query_id))
        found += zip(scores[chosen].astype(np.int64).tolist(), page.ids[chosen].tolist())
        found = sorted(found, key=lambda x: (-x[0], x[1]))[:k]
        if len(found) == k:
            least = max(least, found[-1][0])
    return found


def _search(k: int, width: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, int]] = []
        if len(queries) and len(vectors):
            tree = pages(vectors["vec_id"].to_numpy(), matrix(vectors["v"], width))
            least = queries["least"].fill_null(float("-inf")).to_numpy()
            for query_id, query, bound in zip(queries["query_id"].to_pylist(), matrix(queries["v"], width), least):
                rows += [(query_id, vec_id, score) for score, vec_id in search_pages(tree, query_id, query, k, bound)]
        columns = list(zip(*rows)) if rows else [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])
    return search


def largest_inner_products(embeddings: DataFrame, k: int = 5, every: int = 50) -> DataFrame:
    """query_id, rank, vec_id and score of the k largest inner products of each query with all other vectors.

    Queries are the rows of ``embeddings`` (vec_id, embedding) whose vec_id is divisible by ``every``. Ties go to the
    smaller vec_id; a query with fewer than k others gets them all. Vectors that are null, empty or hold null or
    non-finite components take no part; a shorter vector counts as if it ended in zeros; of rows that repeat a vec_id
    one counts. Other columns are ignored.
    """
    whole = usable(embeddings).select("vec_id", F.transform("v", lambda x: F.floor(x * SCALE).cast("double")).alias("v"))
    whole = checkpointed(whole)
    _, width = widest(whole)
    indexed = first_copies(whole, k)
    routes = sample(indexed, ROUTES)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(pa.chunked_array([batch.column("v")]), width)
            squares = (routes ** 2).sum(axis=1) - 2 * vectors @ routes.T
            near = squares.argmin(axis=1)
            distance = np.sqrt(((vectors - routes[near]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int32()), pa.array(distance)],
                                             names=[*batch.schema.names, "route", "distance"])

    placed = checkpointed(map_batches(indexed, assign, "vec_id long, v array<double>, route int, distance double"))
    groups = {r.route: (r.radius, -(-r.n // GROUP)) for r in placed.groupBy("route").agg(
        F.max("distance").alias("radius"), F.count("*").alias("n")).collect()}  # one row for each routing vector
    used = sorted(groups)
    radius = np.array([groups[r][0] for r in used])

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = matrix(pa.chunked_array([batch.column("v")]), width)
            bounds = queries @ routes[used].T + np.sqrt((queries ** 2).sum(axis=1))[:, None] * radius + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(bounds), pa.list_(pa.float64()))],
                                             names=[*batch.schema.names, "bounds"])

    chosen = whole.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")
    blocks = -(-chosen.count() // BLOCK)
    queries = map_batches(chosen, bound, "query_id long, v array<double>, bounds array<double>")
    if not used:
        return best(queries.selectExpr("query_id", "query_id as vec_id", "0L as score").where("false"), k)
    parts = F.array(*[F.struct(F.lit(r).alias("route"), F.lit(groups[r][1]).alias("parts")) for r in used])
    nodes = queries.withColumn("block", spread("query_id", blocks)).select(
        "query_id", "v", "block", F.explode(F.arrays_zip(F.col("bounds"), parts.alias("node"))).alias("at"),
        (F.col("at.bounds") == F.array_max("bounds")).alias("home"))
    nodes = nodes.select("query_id", "v", "block", "home", F.col("at.bounds").alias("bound"), F.col("at.node.route").alias("route"),
                         F.explode(F.sequence(F.lit(0), F.col("at.node.parts") - 1)).alias("part"))
    split = F.create_map(*[F.lit(x) for r in used for x in (r, groups[r][1])])[F.col("route")]
    vectors = placed.select("vec_id", "v", "route", F.pmod(F.xxhash64("vec_id"), split).cast("int").alias("part"),
                            F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))).alias("block"))
    keys = ["route", "part", "block"]
    search = _search(k, width)
    at_home = checkpointed(meet(nodes.where("home").withColumn("least", F.lit(None).cast("double")), vectors, keys,
                                search, "long"))
    kth = best(at_home, k).where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("least"))
    others = nodes.where("not home").join(kth, "query_id", "left").where("least is null or bound >= least")
    return best(at_home.unionByName(meet(others, vectors, keys, search, "long")), k)

"""Approximate nearest neighbours by cosine, from a permutation index.

A vector is described by its ``NEAREST`` nearest pivots, in order. An index group keeps, for each pivot, the vectors
that have it in their description and at which place. A query goes through the lists of its own pivots only and adds up
Spearman's footrule, the distance between two orders. The vectors with the least footrule are ranked anew by their
cosine. Every vector is indexed; the pivots are a bounded sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.shared import checkpointed
from mrrkit.llm.vectors import best, first_copies, matrix, meet, sample, spread, usable, widest

PIVOTS, NEAREST = 256, 32
#: Vectors in an index group, and queries that search it at once.
GROUP, BLOCK = 8192, 2048
#: The part of a group that is ranked by cosine, and the least number.
RERANKED, LEAST = 0.15, 200


class PermutationIndex:
    """The inverted files of one group of vectors with length 1."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        self.pivots, self.size = pivots, len(vectors)
        self.nearest = min(NEAREST, len(pivots))
        order = self.describe(vectors)
        pivot, place = order.ravel(), np.tile(np.arange(self.nearest), self.size)
        rows = np.repeat(np.arange(self.size), self.nearest)
        by_pivot = np.argsort(pivot, kind="stable")
        cuts = np.searchsorted(pivot[by_pivot], np.arange(len(pivots) + 1))
        self.files = [(rows[by_pivot[a:b]], place[by_pivot[a:b]]) for a, b in zip(cuts, cuts[1:])]

    def describe(self, vectors: np.ndarray) -> np.ndarray:
        """The numbers of each vector's nearest pivots, nearest first."""
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, : self.nearest]

    def footrule(self, description: np.ndarray) -> np.ndarray:
        """The distance of each vector's order from this one; a pivot that one side lacks counts as one place too far.

        Each shared pivot takes off what both sides would pay for it if it were missing on the other.
        """
        far = self.nearest
        saved = np.zeros(self.size, dtype=np.int64)
        for place, pivot in enumerate(description.tolist()):
            rows, places = self.files[pivot]
            saved[rows] += (far - place) + (far - places) - np.abs(place - places)
        return far * (far + 1) - saved


def _search(k: int, width: int, pivots: np.ndarray):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, float]] = []
        if len(queries) and len(vectors):
            ids, plain = vectors["vec_id"].to_numpy(), matrix(vectors["v"], width)
            lengths = np.sqrt((plain * plain).sum(axis=1))
            index = PermutationIndex(plain / lengths[:, None], pivots)
            asked = matrix(queries["v"], width)
            taken = min(len(ids), max(LEAST, int(RERANKED * len(ids))))
            for query_id, query, description in zip(queries["query_id"].to_pylist(), asked, index.describe(asked)):
                near = np.argpartition(index.footrule(description), taken - 1)[:taken]
                near = near[ids[near] != query_id]
                # Row sums, not a matrix product: equal vectors must get equal scores wherever they stand.
                scores = (plain[near] * query).sum(axis=1) / (lengths[near] * np.sqrt((query * query).sum()))
                top = np.lexsort((ids[near], -scores))[:k]
                rows += zip([query_id] * k, ids[near[top]].tolist(), scores[top].tolist())
        columns = list(zip(*rows)) if rows else [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                         pa.array(columns[2], pa.float64())], names=["query_id", "vec_id", "score"])
    return search


def nearest_by_cosine(embeddings: DataFrame, k: int = 5, every: int = 50) -> DataFrame:
    """query_id, rank, vec_id and score (the cosine) of the k nearest vectors found for each query.

    Queries are the rows of ``embeddings`` (vec_id, embedding) whose vec_id is divisible by ``every``; a query is never
    its own neighbour. Ties go to the smaller vec_id; a query with fewer than k others gets them all. Vectors that are
    null, empty, zero or hold null or non-finite components take no part; a shorter vector counts as if it ended in
    zeros; of rows that repeat a vec_id one counts. Other columns are ignored.
    """
    whole = checkpointed(usable(embeddings).where(F.exists("v", lambda x: x != 0)))
    count, width = widest(whole)
    pivots = sample(whole, PIVOTS)
    if count:
        pivots = pivots / np.sqrt((pivots ** 2).sum(axis=1))[:, None]
    chosen = whole.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")
    groups, blocks = -(-count // GROUP), -(-chosen.count() // BLOCK)
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))
    queries = chosen.select("query_id", "v", spread("query_id", blocks).alias("block"), numbers(groups).alias("part"))
    vectors = first_copies(whole, k).select("vec_id", "v", spread("vec_id", groups).alias("part"),
                                            numbers(blocks).alias("block"))
    return best(meet(queries, vectors, ["part", "block"], _search(k, width, pivots), "double"), k)

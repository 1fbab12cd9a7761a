"""What both vector searches need: usable vectors, one copy of each, and groups of queries meeting groups of vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


FOUND = "query_id long, vec_id long, score {}"


def usable(embeddings: DataFrame) -> DataFrame:
    """(vec_id, v) of the vectors that are not null, not empty, and hold finite numbers only.

    Rows without vec_id take no part; of rows that repeat a vec_id one counts.
    """
    v = F.col("embedding").cast("array<double>")
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v"))
            .where(F.col("vec_id").isNotNull() & (F.size("v") > 0) & ~odd).groupBy("vec_id").agg(F.min("v").alias("v")))


def first_copies(vectors: DataFrame, k: int) -> DataFrame:
    """All vectors but those of which k + 1 equal ones have smaller ids.

    These can't be among anyone's k best: the smaller ids have the same score and one of them at most is the query.
    """
    order = Window.partitionBy("v").orderBy("vec_id")
    return vectors.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).drop("n")


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of an array; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), dtype=flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def meet(queries: DataFrame, vectors: DataFrame, keys: list[str], search: Callable[[pa.Table, pa.Table], pa.Table],
         score: str) -> DataFrame:
    """``search`` each group of queries in the group of vectors with the same keys: query_id, vec_id and score."""
    return (queries.groupBy(*keys).cogroup(vectors.groupBy(*keys))
            .applyInArrow(search, FOUND.format(score)))


def best(found: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k best; ties go to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def spread(key: str, groups: int) -> Column:
    """A number below ``groups`` for each key."""
    return F.pmod(F.xxhash64(key), F.lit(max(1, groups))).cast("int")


def sample(vectors: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` different vectors, picked by a hash of their components, as the rows of an array."""
    rows = vectors.select("v").distinct().orderBy(F.xxhash64("v"), "v").limit(most).collect()
    width = max((len(r.v) for r in rows), default=0)
    return np.array([[*r.v, *[0] * (width - len(r.v))] for r in rows])


def widest(vectors: DataFrame) -> tuple[int, int]:
    """The number of vectors and the components of the longest."""
    row = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    return row[0], row[1] or 0

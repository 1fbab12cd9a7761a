"""Documents whose sets of word n-grams are alike: a grouped prefix join.

Documents are linked when 100 * |A and B| >= 85 * |A or B| for their sets of four-word shingles. Then B lacks at most
15 % of A's shingles, so whichever of A's shingles are looked at, B has all of them but so many. The join uses this twice:

1. Each set lists its first shingles by fingerprint, half as many again as a partner may lack. A partner has
   a third of them at least, and early in its own list. Documents with fewer that occur elsewhere link with nothing.
2. The rest are joined on prefixes of their sets, rarest shingles first: documents with equal prefixes and sizes are one
   group, pairs of groups are filtered, and their members are verified on full sets. See :mod:`mrrkit.llm.set_links`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.near_duplicates import AT_ONCE, mix, shingle_sets
from mrrkit.llm.set_links import components_of_rows, connecting_links, may_lack, rarest_first, texts_of
from mrrkit.llm.shared import map_batches, slices, stored

WORDS = 4
PERCENT = 85


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(shingles ^ np.uint64(WORDS)).sum(dtype=np.uint64).view(np.int64))


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text: the size of its set, a key that equal sets share, and the first shingles by fingerprint."""
    for part in slices(batches, "text", AT_ONCE):
        sets = shingle_sets(part.column("text").cast(pa.binary()).to_pylist(), WORDS)
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        lack = sizes * (100 - PERCENT) // 100
        listed = lack + lack // 2 + 1
        yield pa.RecordBatch.from_pydict({
            "doc_id": part.column("doc_id"),
            "hash": part.column("hash"),
            "n": pa.array(sizes),
            "id": pa.array([_set_id(s) for s in sets], pa.int64()),
            "first": pa.array([s[:k].view(np.int64) for s, k in zip(sets, listed)], pa.list_(pa.int64())),
        })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", AT_ONCE):
        sets = shingle_sets(part.column("text").cast(pa.binary()).to_pylist(), WORDS)
        yield pa.RecordBatch.from_pydict({"id": part.column("id"),
                                          "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})


def _with_partners(rows: DataFrame) -> DataFrame:
    """(id, n, doc_id, hash): one row of each set that may be linked with another, going by their first shingles.

    A partner has all that are listed but those it may lack. They are among its own first ones, too, up to
    the number that it lists beyond what may be lacking; the smallest partner lists fewest. Copies meet each
    other on every shingle and stay.
    """
    listed = rows.select("id", F.explode("first").alias("shingle"))
    common = listed.groupBy("shingle").count().where("count > 1").select("shingle")
    met = listed.join(common, "shingle").groupBy("id").agg(F.count("*").alias("met"))
    one = rows.where("n > 0").groupBy("id").agg(F.min("n").alias("n"), F.min(F.struct("doc_id", "hash")).alias("row"))
    least = F.floor(may_lack(F.ceil(F.col("n") * PERCENT / 100), PERCENT) / 2) + 1
    return stored(one.join(met, "id").where(F.col("met") >= least).select("id", "n", "row.*"), "sets-with-partners")


def similar_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links, the document's own included. Null texts and texts
    without words have no shingles and link with nothing. Texts with fewer than four words are one shingle. Rows
    that repeat stay, each with the same result; rows that share a doc_id but not their text are linked only if
    their texts are. A row without doc_id gets the component_id of what it is linked with, or null. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("hash"))
    rows = stored(map_batches(texts, _hashes, "doc_id long, hash long, n long, id long, first array<long>"), "first-shingles")
    wanted = _with_partners(rows)
    shingles = stored(map_batches(texts_of(texts, wanted), _sets, "id long, shingles array<long>"), "shingle-sets")
    sets = stored(rarest_first(shingles).join(wanted.select("id", "n"), "id"), "ordered-sets")
    return components_of_rows(rows, connecting_links(sets, PERCENT)).select("doc_id", F.col("n").alias("n_shingles"), "component_id")

"""Near-duplicate documents: fast similarity sketches, banding, and exact checks on whole shingle sets.

A document's set holds its distinct shingles of five words (fewer words: the whole sequence as one shingle).
Documents are linked when 100 * |A and B| >= 75 * |A or B|; linked documents form a component.

1. One pass over the texts makes a sketch of ``SKETCH`` coordinates per set. A round throws every shingle into a
   hashed bin, where the smallest value stays; later rounds only fill bins that are still empty, and a last round
   per bin makes sure that each coordinate is filled, however small the set.
2. Documents with equal sets are one class from here on, so copies cost nothing more.
3. Sketches are cut into bands. Only classes that agree with another on a band can be linked.
4. These candidates are compared on their full sets of 64-bit fingerprints. Neither many near copies nor a passage that
   many texts share leads to comparisons of all with all: see :mod:`mrrkit.llm.set_links`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.set_links import components_of_rows, connecting_links, rarest_first, texts_of
from mrrkit.llm.shared import map_batches, slices, stored

WORDS = 5
PERCENT = 75
#: 32 bands of 4 coordinates: a pair at similarity 0.75 is missed by all of them once in 190,000 times.
BANDS, ROWS = 32, 4
SKETCH = BANDS * ROWS
#: Bytes of text whose running sums are held at a time.
AT_ONCE = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below 2 ** bits."""
    out = np.ones(1, dtype=np.uint64)
    for i in range(bits):
        out = np.concatenate([out, out * np.uint64(pow(base, 1 << i, 1 << 64))])
    return out


def shingle_sets(texts: list[bytes | None], words: int = WORDS) -> list[np.ndarray]:
    """The sorted, distinct 64-bit fingerprints of each text's shingles; empty without words.

    Words are hashed from running sums over the bytes of all texts at once: a word's sum, shifted back to
    position 0, depends on its letters alone.
    """
    joined = np.frombuffer(b" ".join([t or b"" for t in texts]) + b" ", dtype=np.uint8)
    begins = np.cumsum([0] + [len(t or b"") + 1 for t in texts])
    chars = _LOWER[joined]
    space = _SPACE[chars]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edges[0::2], edges[1::2]
    bits = max(1, int(len(joined)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum((chars + np.uint64(1)) * _powers(int(_BASE), bits)[: len(chars)])])
    word = mix((sums[end] - sums[start]) * _powers(int(_BASE_INVERSE), bits)[start] + (end - start).astype(np.uint64))
    runs = np.zeros(len(word), dtype=np.uint64)
    for k in range(words):
        runs[: max(0, len(word) - k)] += word[k:] * np.uint64(pow(int(_STEP), k + 1, 1 << 64))
    runs = mix(runs)
    first = np.searchsorted(start, begins)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(runs[a: b - words + 1]))
        elif b > a:
            short = word[a:b] * _powers(int(_STEP), 4)[1: b - a + 1]
            out.append(mix(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.empty(0, dtype=np.uint64))
    return out


def sketch(shingles: np.ndarray, size: int = SKETCH) -> np.ndarray:
    """The fast similarity sketch of a non-empty set: two sets agree on a coordinate as often as they are similar.

    A value carries its round above its hash, so the minimum of a bin comes from the earliest round that filled it
    and several rounds can be thrown at once for a small set.
    """
    out = np.full(size, np.iinfo(np.uint64).max, dtype=np.uint64)
    done = 0
    while done < size and out.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(done, min(size, done + max(1, 3 * size // len(shingles))), dtype=np.uint64)[:, None]
        thrown = mix(shingles ^ mix(rounds + np.uint64(1)))
        np.minimum.at(out, (thrown % np.uint64(size)).astype(np.intp).ravel(),
                      ((rounds << np.uint64(48)) | (thrown >> np.uint64(16))).ravel())
        done += len(rounds)
    for i in np.flatnonzero(out == np.iinfo(np.uint64).max):
        last = mix(shingles ^ mix(np.uint64(size + i + 1)[None]))
        out[i] = (np.uint64(size + i) << np.uint64(48)) | (last.min() >> np.uint64(16))
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """One signed 64-bit key per band of a sketch."""
    rows = values.reshape(BANDS, ROWS) * _powers(int(_STEP), 3)[1: ROWS + 1]
    return mix(rows.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text: the size of its set, a key that equal sets share, and the keys of its bands."""
    for part in slices(batches, "text", AT_ONCE):
        sets = shingle_sets(part.column("text").cast(pa.binary()).to_pylist())
        yield pa.RecordBatch.from_pydict({
            "doc_id": part.column("doc_id"),
            "hash": part.column("hash"),
            "n": pa.array([len(s) for s in sets], pa.int64()),
            "id": pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
            "bands": pa.array([band_keys(sketch(s)) if len(s) else None for s in sets], pa.list_(pa.int64())),
        })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", AT_ONCE):
        sets = shingle_sets(part.column("text").cast(pa.binary()).to_pylist())
        yield pa.RecordBatch.from_pydict({
            "id": part.column("id"),
            "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
        })


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and text_hash for each row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links, the document itself included, and
    ``kept`` marks that document. Null texts and texts without words have no shingles and link with nothing. Rows that
    share a doc_id but not their text are linked only if their texts are; ``text_hash`` tells them apart. A row without
    doc_id keeps a null component_id and is kept. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("hash"))
    rows = stored(map_batches(texts, _sketches, "doc_id long, hash long, n long, id long, bands array<long>"), "sketches")
    classes = stored(rows.where("n > 0").groupBy("id").agg(
        F.min("n").alias("n"), F.min(F.struct("doc_id", "hash")).alias("row"), F.min("bands").alias("bands")), "different-sets")
    keys = classes.select("id", F.explode("bands").alias("key"))
    crowded = keys.groupBy("key").count().where("count > 1").select("key")
    banded = keys.join(crowded, "key").select("id").distinct()
    wanted = stored(classes.join(banded, "id").select("id", "n", "row.*"), "candidates")
    shingles = stored(map_batches(texts_of(texts, wanted), _sets, "id long, shingles array<long>"), "shingle-sets")
    sets = stored(rarest_first(shingles).join(wanted.select("id", "n"), "id"), "ordered-sets")
    return components_of_rows(rows, connecting_links(sets, PERCENT)).select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        F.col("hash").alias("text_hash"))

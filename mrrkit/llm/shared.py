"""Helpers that several operators use: stored intermediate tables, labelled samples, text columns."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.session import shared_dir


_shipped: set[str] = set()


def _ship_package(df: DataFrame) -> None:
    """Give this package to the executors, once for each application, so that it needn't be installed there."""
    sc = df.sparkSession.sparkContext
    if sc.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="package-"), f"{os.path.basename(package)}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)


def map_batches(df: DataFrame, each: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand on the executors."""
    _ship_package(df)
    return df.mapInArrow(each, schema)


def new_folder(df: DataFrame, name: str) -> str:
    """A folder name, never used before, inside the folder that all executors share."""
    return f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: it is computed once and survives lost executors."""
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint in the shared folder; Spark removes its files once nothing refers to them."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def free_name(name: str, df: DataFrame) -> str:
    """``name``, with as many underscores after it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """True for the rows kept for testing: crc32 of the id, written as text, leaves ``part`` modulo ``parts``.

    A null id counts as empty text.
    """
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts == part


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int) -> DataFrame:
    """(doc_id, text, y) of at most ``limit`` labelled documents, spread evenly by a hash of the id.

    ``usable`` says which labelled rows may be learned from. ``limit`` bounds what a model is fitted on, so the
    chosen ids are few enough to broadcast.
    """
    chosen = (labels.where(usable & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id"))


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in runs of about ``most_bytes`` of text (one row at least), to bound memory."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
        begin = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > most_bytes:
                yield batch.slice(begin, i - begin)
                begin, total = i, 0
            total += size
        if begin < batch.num_rows:
            yield batch.slice(begin)


def pieces_of(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The pieces of UTF-8 bytes that begin at ``cuts`` (the last cut is the end): number of each, distinct texts."""
    offsets = pa.py_buffer(cuts.astype(np.int32).tobytes())
    found = pa.StringArray.from_buffers(len(cuts) - 1, offsets, pa.py_buffer(data)).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary.to_numpy(zero_copy_only=False).tolist()


def runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One array of all the runs of ``values`` that have these starts and sizes."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]

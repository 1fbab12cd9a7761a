"""How the sources of a language differ in the terms they use.

Terms are counted with sorted pointers. A task joins the bytes of some texts, notes where each term starts, and sorts
these pointers by the bytes that they point to: a multikey quicksort that compares eight bytes at a time and goes on
only inside runs of equal keys. In the sorted order all places of a term are one run, which yields the texts that have it and how
often each source uses it. Only these sums leave the task.

The divergence of two sources compares the smoothed shares of all terms, so it is worked out for blocks of terms
with all sources side by side. Every share is a whole number of billionths and every result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.llm.shared import checkpointed, map_batches, runs, slices, stored

#: A term counts in a language if so many of its documents have it.
LEAST_DOCUMENTS = 10
BEST_TERMS = 10
SHARE = 1_000_000_000
#: Bytes of text whose pointers are sorted together.
AT_ONCE = 8 << 20
#: Sources times terms of a block.
BLOCK_CELLS = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.arange(256) >= 128
_LETTER[65:91] = _LETTER[97:123] = True
#: Masks that keep the first 0 to 8 bytes of a key.
_KEEP = np.array([((1 << 8 * n) - 1) << (64 - 8 * n) for n in range(9)], dtype=np.uint64)


def _keys(data: np.ndarray, starts: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Eight bytes from each start as one number that sorts alike; zeros follow the end of a term."""
    keys = np.zeros(len(starts), dtype=np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | data[starts + i]
    return keys & _KEEP[np.clip(left, 0, 8)]


def sort_pointers(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the terms that start at ``starts``, and where each run of equal terms begins in that order.

    ``data`` must go on for eight bytes after the last term. Terms hold no zero byte.
    """
    keys = _keys(data, starts, sizes)
    order = np.argsort(keys)
    keys = keys[order]
    new = np.concatenate([np.ones(min(1, len(keys)), dtype=bool), keys[1:] != keys[:-1]])
    depth, rows = 8, np.arange(len(order))
    while len(rows):
        # Go on with the runs in which a term is longer than what has been compared.
        run = np.cumsum(new[rows])
        alone = np.bincount(run)[run] == 1
        longer = np.zeros(run[-1] + 1, dtype=bool)
        longer[run[sizes[order[rows]] > depth]] = True
        rows, run = rows[longer[run] & ~alone], run[longer[run] & ~alone]
        if not len(rows):
            break
        pointers = order[rows]
        keys = _keys(data, np.minimum(starts[pointers] + depth, len(data) - 8), sizes[pointers] - depth)
        inside = np.lexsort((keys, run))
        order[rows], keys = pointers[inside], keys[inside]
        new[rows[1:]] |= keys[1:] != keys[:-1]
        depth += 8
    return order, np.flatnonzero(new)


def _count(batches: Iterator[pa.RecordBatch], at_once: int) -> Iterator[pa.RecordBatch]:
    """lang, source, term, the texts that have it and how often it occurs, for some texts at a time."""
    for part in slices(batches, "text", at_once):
        group = pc.struct_field(part.column("key"), "lang"), pc.struct_field(part.column("key"), "source")
        langs, sources = [g.dictionary_encode() for g in group]
        codes = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        texts = part.column("text").cast(pa.binary()).to_pylist()
        data = _LOWER[np.frombuffer(b" ".join(texts) + b" " * 9, dtype=np.uint8)]
        edges = np.flatnonzero(np.diff(_LETTER[data], prepend=False))
        starts, sizes = edges[0::2], edges[1::2] - edges[0::2]
        if not len(starts):
            continue
        order, first = sort_pointers(data, starts, sizes)
        term = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
        ends = np.cumsum([len(t) + 1 for t in texts])
        text = np.searchsorted(ends, starts, side="right")[order]
        pairs, times = np.unique(term * len(texts) + text, return_counts=True)
        cells = pairs // len(texts) * (codes.max() + 1) + codes[pairs % len(texts)]
        by_cell = np.argsort(cells, kind="stable")
        cells, begins = np.unique(cells[by_cell], return_index=True)
        term, code = cells // (codes.max() + 1), cells % (codes.max() + 1)

        pointers = order[first]
        offsets = np.concatenate([[0], np.cumsum(sizes[pointers])])
        names = pa.LargeStringArray.from_buffers(
            len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(runs(data, starts[pointers], sizes[pointers])))
        yield pa.RecordBatch.from_pydict({
            "lang": langs.dictionary.take(pa.array(code // len(sources.dictionary))),
            "source": sources.dictionary.take(pa.array(code % len(sources.dictionary))),
            "term": names.take(pa.array(term)).cast(pa.string()),
            "docs": pa.array(np.diff(np.append(begins, len(pairs))), pa.int64()),
            "n": pa.array(np.add.reduceat(times[by_cell], begins), pa.int64()),
        })


def _named(documents: DataFrame) -> DataFrame:
    """Texts with their group; nulls read as empty text."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")]
    return documents.select(*text).select("text", F.struct("lang", "source").alias("key"))


def count_terms(documents: DataFrame) -> DataFrame:
    """lang, source, term, docs (documents that have the term) and n (places) over all ``documents``."""
    found = map_batches(_named(documents), partial(_count, at_once=AT_ONCE),
                        "lang string, source string, term string, docs long, n long")
    return found.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, rounded down."""
    whole = "decimal(20,0)"
    return F.call_function("div", (n + 2).cast(whole) * F.lit(SHARE).cast("decimal(10,0)"), (total + 2 * terms).cast(whole)) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
    """The difference of each two sources, summed over the terms of a block."""
    sources = groups.column("source").combine_chunks()
    smooth = groups.column("total").to_numpy() + 2 * groups.column("terms").to_numpy()
    names = terms.column("term").combine_chunks().dictionary_encode()
    counts = np.zeros((len(sources), len(names.dictionary)), dtype=np.int64)
    counts[pc.index_in(terms.column("source").combine_chunks(), sources).to_numpy(), names.indices.to_numpy()] = (
        terms.column("n").to_numpy())
    whole = counts.astype(object) if counts.size and counts.max() >= (1 << 63) // SHARE - 2 else counts
    shares = ((whole + 2) * SHARE // smooth[:, None]).astype(np.int64) + 1
    n = len(sources)
    values = [((row - shares) ** 2 // (row + shares)).sum(axis=1) for row in shares]
    return pa.table({"lang": pa.array([key[0].as_py()] * n * n, pa.string()),
                     "source": sources.take(pa.array(np.repeat(np.arange(n), n))),
                     "item": sources.take(pa.array(np.tile(np.arange(n), n))),
                     "value": pa.array(np.concatenate(values), pa.int64())})


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (each other source of the language) and their difference over all kept terms.

    Each block of a language's terms meets all of its sources; a language gets as many blocks as its terms call for.
    """
    blocks = groups.groupBy("lang").agg(F.max("terms").alias("terms"), F.count("*").alias("sources")).select(
        "lang", F.ceil(F.col("terms") * F.col("sources") / BLOCK_CELLS).cast("int").alias("blocks"))
    listed = (kept.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int"))
              .select("lang", "block", "source", "term", "n"))
    sides = (groups.join(blocks, "lang").where("blocks > 0")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("lang", "block", "source", "total", "terms"))
    found = (listed.groupBy("lang", "block").cogroup(sides.groupBy("lang", "block"))
             .applyInArrow(_compare, "lang string, source string, item string, value long")
             .where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    # Languages without terms have no blocks; their sources don't differ.
    other = groups.select("lang", F.col("source").alias("item"))
    bare = (groups.where("terms = 0").select("lang", "source").join(other, "lang").where("source <> item")
            .select("lang", "source", "item", F.lit(0).cast("long").alias("value")))
    return found.unionByName(bare)


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, best: int = BEST_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank for every pair of lang and source in ``documents`` (text, lang, source).

    Part ``pair`` lists each other source of the language with the difference over all terms that at least
    ``least_documents`` of its documents have. Part ``term`` lists up to ``best`` of the terms that the source uses more than its
    language does. Ranks go by falling value, ties by item. Nulls read as empty text, and an empty lang or source is a
    value like any other; rows that repeat count as often as they occur. A source without texts is compared, too; a
    language with a single source has no pairs. Other columns are ignored. One text is sorted as a whole, so a task needs memory for
    its longest text.
    """
    counted = stored(count_terms(documents), "term-counts")
    terms = checkpointed(counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
                         .where(F.col("docs") >= least_documents).select("lang", "term", "lang_n"))
    kept = stored(counted.join(terms, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "kept-terms")
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = checkpointed(
        _named(documents).select("key.*").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total")]))

    p = _share(F.col("n"), F.col("total"), F.col("terms"))
    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    own = (kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
           .where("p > q").withColumn("value", _difference(F.col("p"), F.col("q"))).drop("p", "q"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    parts = [(_pairs(kept, groups), "pair", F.lit(True)), (own, "term", F.col("rank") <= best)]
    pairs, own = [part.withColumn("rank", F.row_number().over(order)).where(upto)
                  .select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank") for part, name, upto in parts]
    return pairs.unionByName(own)

"""Token ids in binary files of patched frame-of-reference blocks.

Layout of a file, all numbers little-endian:

    magic "PFOR1" and three zero bytes; documents, ids and blocks as uint64
    doc_id of each document, int64; first id of each document, uint64, and the number of ids
    start of each block in the body, uint64, and the body's length
    body: per block its minimum (uint32), width (uint8), exceptions (uint8) and ids (uint16), the low bytes of
    every id less the minimum; then the exceptions' places (uint8) and high bits (uint32)

A block has up to ``BLOCK`` ids. Its width is the number of bytes that nine in ten of its ids need; the bits that the
rest have above it go to the exceptions. Blocks start where the index says, so any document can be read alone.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mrrkit.llm.shared import checkpointed, map_batches, new_folder, pieces_of, runs, slices

MAGIC = b"PFOR1\0\0\0"
BLOCK = 128
FITTING = 0.9
END_OF_TEXT = 1
#: Words, and the parts that they are made of, kept with their ids; a full store starts anew.
KEPT_WORDS, KEPT_PARTS = 100_000, 250_000
#: Signs that often follow a word. No piece has both letters and signs, but for contractions, which begin with a sign.
SIGNS = ".,!?;:*&%$#"
HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("ids", "<u2")])


def _bytes_at(starts: np.ndarray, size: int) -> np.ndarray:
    return starts[:, None] + np.arange(size)


def pack(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The starts of the blocks of ``ids`` (uint32), with the body's length at the end, and the body."""
    if not len(ids):
        return np.zeros(1, "<u8"), b""
    count = -(-len(ids) // BLOCK)
    blocks = np.pad(ids, (0, count * BLOCK - len(ids)), mode="edge").astype("<u4").reshape(count, BLOCK)
    head = np.zeros(count, HEAD)
    head["ids"] = BLOCK
    head["ids"][-1] = len(ids) - (count - 1) * BLOCK
    head["least"] = blocks.min(axis=1)
    rest = blocks - head["least"][:, None]
    for width in range(4):
        head["width"] += np.count_nonzero(rest >> np.uint32(8 * width), axis=1) > (1 - FITTING) * BLOCK
    high = np.zeros_like(rest)
    for width in range(4):
        own = head["width"] == width
        high[own] = rest[own] >> np.uint32(8 * width)
    head["exceptions"] = np.count_nonzero(high, axis=1)
    tails = HEAD.itemsize + BLOCK * head["width"].astype(np.int64)
    ends = np.cumsum(tails + 5 * head["exceptions"].astype(np.int64))
    starts = np.concatenate([[0], ends])
    body = np.zeros(ends[-1], dtype=np.uint8)
    body[_bytes_at(starts[:-1], HEAD.itemsize)] = head.view(np.uint8).reshape(count, HEAD.itemsize)
    for width in range(1, 5):
        own = np.flatnonzero(head["width"] == width)
        low = rest[own].view(np.uint8).reshape(len(own), BLOCK, 4)[:, :, :width]
        body[_bytes_at(starts[own] + HEAD.itemsize, BLOCK * width)] = low.reshape(len(own), BLOCK * width)
    block, place = np.nonzero(high)
    nth = np.arange(len(block)) - (np.cumsum(head["exceptions"], dtype=np.int64) - head["exceptions"])[block]
    places = (starts[:-1] + tails)[block]
    body[places + nth] = place
    bits = high[block, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    body[_bytes_at(places + head["exceptions"][block] + 4 * nth, 4)] = bits
    return starts.astype("<u8"), body.tobytes()


def unpack(starts: np.ndarray, body: bytes) -> np.ndarray:
    """The ids of consecutive blocks; ``starts`` are theirs, with the end of the last, in ``body``."""
    data, begin = np.frombuffer(body, np.uint8), starts[:-1].astype(np.int64)
    if not len(begin):
        return np.empty(0, np.uint32)
    head = data[_bytes_at(begin, HEAD.itemsize)].view(HEAD)[:, 0]
    ids = np.zeros((len(begin), BLOCK, 4), dtype=np.uint8)
    for width in range(1, 5):
        own = np.flatnonzero(head["width"] == width)
        low = data[_bytes_at(begin[own] + HEAD.itemsize, BLOCK * width)]
        ids[own, :, :width] = low.reshape(len(own), BLOCK, width)
    ids = ids.view("<u4")[:, :, 0]
    block = np.repeat(np.arange(len(begin)), head["exceptions"])
    nth = np.arange(len(block)) - (np.cumsum(head["exceptions"], dtype=np.int64) - head["exceptions"])[block]
    places = (begin + HEAD.itemsize + BLOCK * head["width"].astype(np.int64))[block]
    high = data[_bytes_at(places + head["exceptions"][block] + 4 * nth, 4)].view("<u4")[:, 0]
    ids[block, data[places + nth]] |= high << (8 * head["width"][block].astype(np.uint32))
    ids += head["least"][:, None]
    return ids.ravel()[: (len(begin) - 1) * BLOCK + int(head["ids"][-1])]


@cache
def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: its own if it can be seen, else one from 256 on."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(byte if byte in seen else next(hidden)) for byte in range(256)]


class Words(dict):
    """Words met so far with their ids as bytes. White space never joins two words, so words are encoded alone."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.parts: dict[str, bytes] = {"": b""}

    def _learn(self, texts: list[str]) -> None:
        """Add parts that aren't known yet. Small letters are their own normal form and one piece."""
        letters, others = _byte_letters(), []
        for text in texts:
            if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
                own = text if text.isascii() else text.encode().decode("latin-1").translate(letters)
                self.parts[text] = np.array([x.id for x in self.tokenizer.model.tokenize(own)], "<u4").tobytes()
            else:
                others.append(text)
        for text, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.parts[text] = np.array(found.ids, "<u4").tobytes()

    def ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word. A word of letters with signs after it is looked up in two parts."""
        if len(self) > KEPT_WORDS:
            self.clear()
        if len(self.parts) > KEPT_PARTS:
            self.parts = {"": b""}
        split = {}
        for word in words:
            if word not in self:
                text = word.rstrip(" \n")
                stem = text.rstrip(SIGNS)
                # The small form of İ and Σ depends on what is around. A letter that isn't in normal form may end in a mark
                # once it is, and marks join the signs after them.
                if (stem.isalpha() and "İ" not in stem and "Σ" not in stem
                        and (stem.isascii() or unicodedata.is_normalized("NFC", stem))):
                    split[word] = (stem.lower(), text[len(stem):])
                else:
                    split[word] = (text, "")
        self._learn([text for text in {text for pair in split.values() for text in pair} if text not in self.parts])
        self.update({word: self.parts[stem] + self.parts[signs] for word, (stem, signs) in split.items()})
        return [self[word] for word in words]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, with ``END_OF_TEXT`` after them. Distinct words are looked up once for all texts."""
        data = np.frombuffer("\n".join([*texts, ""]).encode(), dtype=np.uint8)
        if not texts:
            return []
        ends = np.cumsum([len(text.encode()) + 1 for text in texts])
        cuts = np.concatenate([[0], np.flatnonzero((data == 32) | (data == 10)) + 1])
        numbers, words = pieces_of(data, cuts)
        ids = self.ids(words)
        sizes = np.array([len(x) // 4 for x in ids])
        flat = runs(np.frombuffer(b"".join(ids), "<u4"), (np.cumsum(sizes) - sizes)[numbers], sizes[numbers])
        stops = np.cumsum(sizes[numbers])[np.searchsorted(cuts, ends) - 1]
        return np.split(np.insert(flat, stops, END_OF_TEXT), (stops + np.arange(1, len(stops) + 1))[:-1])


@cache
def _words(definition: str) -> Words:
    return Words(Tokenizer.from_str(definition))


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI or path, and the path there."""
    where = urlsplit(folder)
    if where.scheme in ("", "file"):
        return fs.LocalFileSystem(), where.path
    return fs.FileSystem.from_uri(folder)


def _writer(folder: str, definition: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = _words(definition), None
        doc_ids, counts, packed, bodies, waiting = [], [], [], [], np.empty(0, np.uint32)
        length = 0

        def close(all_of_it: bool) -> None:
            """Pack what waits, whole blocks only before the end."""
            nonlocal waiting, length
            keep = len(waiting) if all_of_it else len(waiting) // BLOCK * BLOCK
            starts, body = pack(waiting[:keep])
            packed.append(starts[:-1] + np.uint64(length))
            bodies.append(body)
            waiting, length = waiting[keep:], length + len(body)

        for rows in slices(batches, "text"):
            part = rows.column("part")[0].as_py() if part is None else part
            ids = words.encode([text or "" for text in rows.column("text").to_pylist()])
            doc_ids.append(rows.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False))
            nulls = rows.column("doc_id").is_null().to_numpy(zero_copy_only=False)
            if nulls.any():
                doc_ids[-1] = np.where(nulls, np.iinfo(np.int64).min, doc_ids[-1])
            counts += [len(x) for x in ids]
            waiting = np.concatenate([waiting, *ids])
            close(False)
        if part is None:
            return
        close(True)
        starts = np.concatenate([*packed, [np.uint64(length)]]).astype("<u8")
        firsts = np.concatenate([[0], np.cumsum(counts)]).astype("<u8")
        system, path = file_system(folder)
        name = f"{path}/part-{part:06d}.pfor"
        system.create_dir(path, recursive=True)
        # A second attempt at the task writes the same bytes; only whole files ever bear the final name.
        with system.open_output_stream(own := f"{name}.{id(words):x}-{np.random.SeedSequence().entropy:x}") as out:
            out.write(MAGIC + np.array([len(counts), firsts[-1], len(starts) - 1], "<u8").tobytes())
            for piece in (np.concatenate(doc_ids).astype("<i8"), firsts, starts):
                out.write(piece.tobytes())
            for body in bodies:
                out.write(body)
        system.move(own, name)
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name.rpartition("/")[2]],
                                          "n_ids": pa.array([int(firsts[-1])], pa.int64())})
    return write


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Encode whole texts, end each with ``END_OF_TEXT``, and write them to ``folder`` in ascending doc_id order.

    Returns one row per file: part (its place in the order), file, n_ids and start (ids in the files before).
    Null texts count as empty; rows without doc_id come first; repeated ids stay, ordered by text. ``folder`` must be
    shared by all executors and new. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
               .withColumn("part", F.spark_partition_id()))
    files = checkpointed(map_batches(ordered, _writer(folder, definition), "part int, file string, n_ids long"))
    # One row per file, so this window stays small however long the texts are.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_documents(system: fs.FileSystem, path: str, ids_at_once: int = 1 << 20) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, first id in the file, ids) of each document of one file, a few blocks in memory at a time."""
    with system.open_input_file(path) as source:
        if source.read(8) != MAGIC:
            raise ValueError(f"{path} is no token file")
        documents, _, blocks = np.frombuffer(source.read(24), "<u8").tolist()
        doc_ids = np.frombuffer(source.read(8 * documents), "<i8")
        firsts = np.frombuffer(source.read(8 * documents + 8), "<u8").astype(np.int64)
        starts = np.frombuffer(source.read(8 * blocks + 8), "<u8")
        body, done = source.tell(), 0
        while done < documents:
            stop = max(done + 1, int(np.searchsorted(firsts, firsts[done] + ids_at_once, "right")) - 1)
            a, b = firsts[done] // BLOCK, -(-firsts[stop] // BLOCK)
            source.seek(body + int(starts[a]))
            ids = unpack(starts[a: b + 1] - starts[a], source.read(int(starts[b] - starts[a])))
            for i in range(done, stop):
                doc_id = None if doc_ids[i] == np.iinfo(np.int64).min else int(doc_ids[i])
                yield doc_id, int(firsts[i]), ids[firsts[i] - a * BLOCK: firsts[i + 1] - a * BLOCK]
            done = stop


def token_file_digests(files: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the files that ``write_token_files`` listed.

    ``start`` counts the ids of all documents before; the checksum is over little-endian unsigned 32-bit ids.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                found = [(doc_id, row["start"] + first, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                         for doc_id, first, ids in read_documents(system, f"{path}/{row['file']}")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*found)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "start", "part").repartition(max(1, files.count()), "part")
    return map_batches(spread, read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the documents' token files to a new shared folder and digest what is read back from them."""
    folder = new_folder(documents, "token-files")
    return token_file_digests(write_token_files(documents, tokenizer_file, folder), folder)

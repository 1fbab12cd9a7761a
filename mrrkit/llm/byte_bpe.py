"""Byte-level BPE encoding and decoding with a published rank file.

Texts are cut into pieces without a regular expression. Every code point gets a class from an array; a piece can
start or not depending on the state of a small automaton, and the automaton's transition functions are composed by
an associative scan over the whole text at once. Each piece is merged pair by pair, lowest rank first, and the
result is kept for the next time the piece occurs.

The pieces are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.shared import map_batches, pieces_of, runs, slices

#: Symbols that the automaton reads: letter, number, other, an apostrophe that opens a contraction of one or of two
#: letters, a blank before more blanks or the end, a last blank that joins the next piece, any other last blank, and
#: the end of a text.
LETTER, NUMBER, OTHER, SHORT, LONG, BLANK, JOIN, LAST, END = range(9)
#: Its states: a new piece comes next, inside letters, numbers or others, after a joining blank, inside blanks,
#: one or two letters before the end of a contraction.
FRESH, LETTERS, NUMBERS, OTHERS, JOINED, BLANKS, ONE_LEFT, TWO_LEFT = range(8)
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Pieces kept with their ids; a full store starts anew. Longer pieces are rarely met again.
KEPT_PIECES, KEPT_CHARS = 400_000, 40
#: Up to so many bytes a piece is merged by looking through its pairs, beyond them with a heap.
SHORT_PIECE, NEVER = 60, 1 << 32


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece starts at this symbol."""
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (FRESH if state == ONE_LEFT else ONE_LEFT), False
    if symbol in (LETTER, NUMBER):
        run = LETTERS if symbol == LETTER else NUMBERS
        return run, state not in (run, JOINED)
    if symbol in (OTHER, SHORT, LONG):
        if state in (OTHERS, JOINED):
            return OTHERS, False
        return {OTHER: OTHERS, SHORT: ONE_LEFT, LONG: TWO_LEFT}[symbol], True
    if symbol == BLANK:
        return BLANKS, state != BLANKS
    return (JOINED if symbol == JOIN else FRESH), True


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every function that symbols can compose to, numbered: the number of "g after f", which functions are
    constant, what each makes of the state FRESH, and whether a piece starts, by state and symbol."""
    functions = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(9)]
    number = {f: i for i, f in reversed(list(enumerate(functions)))}
    i = 0
    while i < len(functions):
        for f, g in [(functions[i], functions[s]) for s in range(9)]:
            both = tuple(g[state] for state in f)
            if both not in number:
                number[both] = len(functions)
                functions.append(both)
        i += 1
    after = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], dtype=np.uint8)
    starts = np.array([[_step(state, symbol)[1] for symbol in range(9)] for state in range(8)])
    return after, np.array([len(set(f)) == 1 for f in functions]), np.array([f[0] for f in functions], np.uint8), starts


def _members(category: str) -> np.ndarray:
    """The code points that the split pattern's own engine puts in a category; Python's table may be older."""
    engine = tiktoken.Encoding("characters", pat_str=rf"\p{{{category}}}", special_tokens={},
                               mergeable_ranks={bytes([i]): i for i in range(256)})
    every = np.delete(np.arange(0x110000, dtype="<u4"), np.s_[0xD800:0xE000]).tobytes().decode("utf-32-le")
    found = engine.decode_bytes(engine.encode_ordinary(every)).decode()
    return np.frombuffer(found.encode("utf-32-le"), dtype="<u4")


@cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or BLANK for every code point."""
    out = np.full(0x110000, OTHER, np.uint8)
    out[_members("L")] = LETTER
    out[_members("N")] = NUMBER
    out[WHITE_SPACE] = BLANK
    return out


def piece_starts(text: str, ends: np.ndarray) -> np.ndarray:
    """The code-point offsets at which pieces start in several texts at once.

    ``text`` has every text followed by one character of any kind, at ``ends``; these characters are pieces too.
    """
    after, constant, from_fresh, starts = _automaton()
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    symbols = _classes()[points]
    symbols[ends] = BLANK
    last = np.flatnonzero((symbols[:-1] == BLANK) & (symbols[1:] != BLANK))
    symbols[last] = np.where(points[last] == 32, JOIN, LAST)
    quotes = np.flatnonzero(points == 39)
    quotes = quotes[symbols[quotes] == OTHER]
    one, two = points[quotes + 1], points[np.minimum(quotes + 2, len(points) - 1)]
    inside = symbols[quotes + 1] == LETTER
    symbols[quotes[inside & np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pair = np.any([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")], axis=0)
    symbols[quotes[inside & pair & (symbols[np.minimum(quotes + 2, len(points) - 1)] == LETTER)]] = LONG
    symbols[ends] = END
    # After each pass a function covers twice as many symbols; once all are constant, what came before is settled.
    function, reach = symbols.copy(), 1
    while reach < len(symbols) and not constant[function[reach:]].all():
        pairs = function[:-reach].astype(np.uint16) * len(after) + function[reach:]
        function[reach:] = after.ravel().take(pairs)
        reach *= 2
    before = np.concatenate([np.zeros(1, np.uint8), from_fresh[function[:-1]]])
    return np.flatnonzero(starts[before, symbols])


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece: the neighbours that make the lowest-ranked token join first, from the left if equal."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) <= SHORT_PIECE:
        cuts = list(range(len(piece) + 1))
        pairs = [ranks.get(piece[i: i + 2], NEVER) for i in range(len(piece) - 1)]
        while pairs and (least := min(pairs)) < NEVER:
            i = pairs.index(least)
            del pairs[i], cuts[i + 1]
            if i:
                pairs[i - 1] = ranks.get(piece[cuts[i - 1]: cuts[i + 1]], NEVER)
            if i < len(pairs):
                pairs[i] = ranks.get(piece[cuts[i]: cuts[i + 2]], NEVER)
        return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]
    size = len(piece)
    right, left = list(range(1, size + 1)), list(range(-1, size - 1))
    end = right.copy()
    heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i: i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        j = right[i]
        if end[i] < 0 or j >= size or end[i] >= stop or end[j] != stop:
            continue  # one of the two has been merged meanwhile
        end[i], end[j], right[i] = stop, -1, right[j]
        if right[j] < size:
            left[right[j]] = i
            if (rank := ranks.get(piece[i: end[right[j]]])) is not None:
                heapq.heappush(heap, (rank, i, end[right[j]]))
        if left[i] >= 0 and (rank := ranks.get(piece[left[i]: stop])) is not None:
            heapq.heappush(heap, (rank, left[i], stop))
    return [ranks[piece[i: end[i]]] for i in range(size) if end[i] >= 0]


class Codec(dict):
    """Pieces met so far with their ids as little-endian 32-bit integers; encodes and decodes whole texts."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        tokens = {i: token for token, i in ranks.items()}
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_sizes = np.array([len(token) for token in ordered])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(ordered), dtype=np.uint8)

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(merged(piece.encode(), self.ranks), dtype="<u4").tobytes()
        if len(piece) <= KEPT_CHARS:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. Distinct pieces are looked up once for all texts."""
        joined = "\n".join([*texts, ""])
        if not texts:
            return []
        ends = np.cumsum([len(text) + 1 for text in texts]) - 1
        starts = piece_starts(joined, ends)
        data = np.frombuffer(joined.encode(), dtype=np.uint8)
        places = np.flatnonzero((data & 0xC0) != 0x80) if len(data) > len(joined) else np.arange(len(data))
        numbers, pieces = pieces_of(data, np.append(places[starts], len(data)))
        ids = [self[piece] for piece in pieces]
        sizes = np.array([len(x) // 4 for x in ids])
        at_end = np.searchsorted(starts, ends)
        counts = sizes[numbers]
        counts[at_end] = 0
        flat = runs(np.frombuffer(b"".join(ids), "<u4"), (np.cumsum(sizes) - sizes)[numbers], counts)
        return np.split(flat, np.cumsum(counts)[at_end[:-1]])

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        """The number of bytes of each token."""
        return self.token_sizes[ids]

    def decode(self, ids: np.ndarray) -> bytes:
        return runs(self.token_bytes, self.token_starts[ids], self.token_sizes[ids]).tobytes()


@cache
def codec(rank_lines: bytes) -> Codec:
    """The codec of a rank file's content; a worker process makes it once."""
    return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())})


def encode_texts(documents: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, ids and offsets of each row: the token ids of the whole text and each token's first byte.

    Null and empty texts have no ids. Rows are taken as they come, so repeated rows and ids stay. ``rank_file``
    is read here and travels with the tasks (under 1 MB for 50,000 tokens). Other columns are ignored.
    """
    with open(rank_file, "rb") as f:
        rank_lines = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_lines)
        for part in slices(batches, "text"):
            ids = own.encode([text or "" for text in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "ids": pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())),
                "offsets": pa.array([np.cumsum(own.sizes(x)) - own.sizes(x) for x in ids], pa.list_(pa.int64())),
            })

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), encode,
                       "doc_id long, ids array<int>, offsets array<long>")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and text (bytes) of each row of ``encoded`` (doc_id, ids); null ids give null."""
    with open(rank_file, "rb") as f:
        rank_lines = f.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_lines)
        for batch in batches:
            texts = [None if ids is None else own.decode(np.array(ids, np.int64))
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.binary())})

    return map_batches(encoded.select(F.col("doc_id").cast("long"), "ids"), decode, "doc_id long, text binary")


def round_trip_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of each row: encoded, decoded again, and both digested.

    A null text counts as empty. Digests are lowercase hexadecimal; ids are digested as little-endian unsigned
    32-bit integers.
    """
    with open(rank_file, "rb") as f:
        rank_lines = f.read()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_lines)
        for part in slices(batches, "text"):
            ids = own.encode([text or "" for text in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(own.decode(x)).hexdigest() for x in ids], pa.string()),
            })

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), digest,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

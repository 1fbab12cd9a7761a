"""Quality of whole texts: a linear-chain conditional random field labels every line good or bad.

A line's features say how it is written (case, signs, digits, repeated words, repeated lines), and the features of the
lines before and after it are added. The field's marginals, by the forward-backward algorithm, give each line's chance
of being good in view of the whole text. Weighted by length, they make the document's quality, and a logistic curve
turns that into the score. The field is trained on documents' labels: each line bears that of its document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.logistic import apply_logistic, fit_logistic
from mrrkit.llm.shared import held_out, labelled_sample, map_batches, slices

#: The field is fitted on at most so many labelled documents, in stretches of so many lines.
SAMPLE_DOCUMENTS, STRETCH = 3_000, 64
GOOD_FROM = 0.3
LOWER, UPPER, DIGITS = ascii_lowercase.encode() + bytes(range(128, 256)), ascii_uppercase.encode(), digits.encode()
STOPS, BLANKS = b".,;:!?'\"()-", b" \t\r"
FEATURES = 9


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of each line, its neighbours' included, and the lines' lengths."""
    lines = text.split("\n")
    seen = Counter(lines)
    own = np.zeros((len(lines) + 2, FEATURES), dtype=np.float32)
    sizes = np.zeros(len(lines))
    for i, line in enumerate(lines, 1):
        data = line.encode()
        size = len(data)
        sizes[i - 1] = size
        if not size:
            continue
        words = data.split()
        count = max(1, len(words))
        rest = data.translate(None, LOWER)
        lower, rest2 = size - len(rest), rest.translate(None, UPPER)
        upper, rest3 = len(rest) - len(rest2), rest2.translate(None, DIGITS)
        number, rest4 = len(rest2) - len(rest3), rest3.translate(None, BLANKS)
        signs = len(rest4.translate(None, STOPS))
        own[i] = (1, upper / (upper + lower + 1), number / size, signs / count, (len(rest4) - signs) / count,
                  len(set(words)) / count, min(size / count, 40) / 10, seen[line] > 1, np.log1p(count) / 5)
    return np.hstack([own[1:-1], own[:-2], own[2:]]), sizes


def marginals(emissions: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Each line's chance of being good. ``emissions`` favour good over bad; ``change`` has the scores of bad and good
    (rows) being followed by bad and good."""
    (bb, bg), (gb, gg) = np.exp(change).tolist()
    odds = np.exp(np.clip(emissions, -30, 30)).tolist()
    forward, ahead = [], (1.0, 1.0)
    for i, x in enumerate(odds):
        bad, good = (1.0, x) if not i else (ahead[0] * bb + ahead[1] * gb, (ahead[0] * bg + ahead[1] * gg) * x)
        ahead = bad / (bad + good), good / (bad + good)
        forward.append(ahead)
    out, behind = np.empty(len(odds)), (1.0, 1.0)
    for i in range(len(odds) - 1, -1, -1):
        bad, good = forward[i][0] * behind[0], forward[i][1] * behind[1]
        out[i] = good / (bad + good)
        x = odds[i] * behind[1]
        bad, good = bb * behind[0] + bg * x, gb * behind[0] + gg * x
        behind = bad / (bad + good), good / (bad + good)
    return out


def fit_field(texts: list[np.ndarray], labels: list[int], steps: int = 150, rate: float = 0.1,
              ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and scores of the changes that make the labels likely, by gradient ascent (Adam)."""
    pieces = [(x[i: i + STRETCH], y) for x, y in zip(texts, labels) for i in range(0, len(x), STRETCH)]
    if not pieces:
        return np.zeros(3 * FEATURES), np.zeros((2, 2))
    longest = max(len(x) for x, _ in pieces)
    x = np.zeros((longest, len(pieces), 3 * FEATURES), dtype=np.float32)
    there = np.zeros((longest, len(pieces)), dtype=bool)
    for i, (piece, _) in enumerate(pieces):
        x[: len(piece), i], there[: len(piece), i] = piece, True
    y = np.array([label for _, label in pieces])
    flat = x[there]
    weights = np.zeros(3 * FEATURES + 4)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    lines = there.sum()
    for step in range(1, steps + 1):
        change = np.exp(weights[-4:].reshape(2, 2))
        emit = np.ones((longest, len(pieces), 2))
        emit[:, :, 1] = np.exp(np.clip(x @ weights[:-4], -30, 30))
        forward, backward = np.empty_like(emit), np.ones_like(emit)
        for t in range(longest):
            ahead = emit[t] * (forward[t - 1] @ change if t else 1)
            forward[t] = ahead / ahead.sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            behind = (emit[t + 1] * backward[t + 1]) @ change.T
            backward[t] = np.where(there[t + 1][:, None], behind / behind.sum(axis=1, keepdims=True), 1)
        chance = forward * backward
        chance /= chance.sum(axis=2, keepdims=True)
        slope = np.zeros_like(weights)
        slope[:-4] = (y[None] - chance[:, :, 1])[there] @ flat
        pairs = forward[:-1, :, :, None] * change * (emit * backward)[1:, :, None, :]
        pairs = (pairs / pairs.sum(axis=(2, 3), keepdims=True))[there[1:]].sum(axis=0)
        true = np.bincount(3 * np.broadcast_to(y, there[1:].shape)[there[1:]], minlength=4)
        slope[-4:] = true - pairs.ravel()
        slope = slope / lines - ridge * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights += rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-4], weights[-4:].reshape(2, 2)


def text_quality(features: np.ndarray, sizes: np.ndarray, weights: np.ndarray, change: np.ndarray) -> float:
    """The lines' chances of being good, weighted by their lengths, as log odds."""
    good = marginals(features @ weights, change)
    mean = (good * (sizes + 1)).sum() / (sizes + 1).sum()
    return float(np.log((mean + 1e-3) / (1 - mean + 1e-3)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        found = [line_features(text) for text in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_pydict({
            "y": part.column("y"), "features": pa.array([x.ravel() for x, _ in found], pa.list_(pa.float32())),
            "sizes": pa.array([sizes for _, sizes in found], pa.list_(pa.float64()))})


def score_quality(documents: DataFrame, labels: DataFrame, parts: int = 5, part: int = 0,
                  limit: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """doc_id, held_out, score and predicted for each row of ``documents`` (doc_id, text).

    ``labels`` (doc_id, quality) are learned from where crc32 of the id isn't ``part`` modulo ``parts``, at most
    ``limit`` of them; the other rows are marked ``held_out``. A score looks at nothing but the text. Null and empty
    texts are scored as one empty line; repeated rows and ids stay; other columns are ignored. Without labels every
    score is 0.5.
    """
    sample = labelled_sample(documents, labels, "quality", ~held_out("doc_id", parts, part), limit)
    rows = map_batches(sample.select("y", "text"), _features, "y int, features array<float>, sizes array<double>")
    table = rows.toArrow()  # numbers of at most ``limit`` texts
    texts = [x.values.to_numpy().reshape(-1, 3 * FEATURES) for x in table["features"]]
    sizes, y = [x.values.to_numpy() for x in table["sizes"]], table["y"].to_pylist()
    weights, change = fit_field(texts, y)
    found = np.array([[text_quality(x, size, weights, change)] for x, size in zip(texts, sizes)]).reshape(-1, 1)
    curve = fit_logistic(found, np.array(y))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in slices(batches, "text"):
            texts = [text or "" for text in some.column("text").to_pylist()]
            found = np.array([[text_quality(*line_features(text), weights, change)] for text in texts])
            yield pa.RecordBatch.from_pydict({"doc_id": some.column("doc_id"),
                                              "score": pa.array(apply_logistic(found, curve))})

    scored = map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), score,
                         "doc_id long, score double")
    return scored.select("doc_id", held_out("doc_id", parts, part).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))

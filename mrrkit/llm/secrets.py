"""Secrets in texts: three fixed rules, and two character models that tell random strings from identifiers.

The rules find assignments to names like ``password``, access keys that begin with AKIA, and long hexadecimal runs.
What they find also serves as the labelled sample of random strings; long words of letters are the sample of ordinary
identifiers. A first-order Markov model of characters is trained on either. A further string is reported when the
models' log-likelihood ratio, by character, is above a threshold. All of it is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts, and the least length, in the order in which kinds are listed. Runs
#: that are too short can't hold a match of the last two, so their least length is part of the pattern.
RULES = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", "[0-9a-f]{32,}", 0, 32),
]
#: The kind of what only the models find, the strings they judge, and the characters they know.
MODEL, CANDIDATE = "random", "[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
IDENTIFIER = "[A-Za-z_]{12,}"
#: The models are trained on the strings of about so many documents, chosen by a hash of the text.
SAMPLE_DOCUMENTS = 20_000
#: How many pairs the frequency of single characters is worth.
SMOOTHING = 10
#: Least log-likelihood ratio by character.
THRESHOLD = 1.0


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out only once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _length(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0), lambda n, part: n + F.length(part))


def _matches(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """The spans of all matches, in code points, whose ``group`` is long enough.

    Spark gives the matches and the text between them, not their places, so these are summed from lengths.
    """
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("values"),
                     F.split(text, pattern, -1).alias("between"))
    return _bound(found, lambda x: F.filter(F.transform(x["all"], lambda match, i: _bound(
        _length(F.slice(x["between"], 1, i + 1)) + _length(F.slice(x["all"], 1, i)),
        lambda start: F.struct(start.alias("start"), F.lit(rank).alias("rank"),
                               (start + F.length(match)).alias("end"), F.lit(kind).alias("kind"),
                               F.element_at(x["values"], i + 1).alias("value")))),
        lambda span: F.length(span["value"]) >= least))


def rule_spans(text: Column) -> Column:
    """All spans that the rules find, leftmost and without overlaps for each kind; by start, then kind."""
    return F.array_sort(F.concat(*[_matches(text, i, *rule) for i, rule in enumerate(RULES)]))


def _pairs(strings: DataFrame) -> DataFrame:
    """How often each pair of neighbouring characters occurs in a column ``value``."""
    places = F.explode(F.sequence(F.lit(1), F.length("value") - 1))
    return (strings.where(F.length("value") > 1).select("value", places.alias("i"))
            .groupBy(F.expr("substring(value, i, 1)").alias("a"), F.expr("substring(value, i + 1, 1)").alias("b"))
            .count())


def log_ratios(samples: DataFrame) -> list[float]:
    """log P(next character | character) of random strings less that of identifiers, for each pair of ``ALPHABET``.

    ``samples`` has a value and whether it is random. What reaches the driver is bounded by the alphabet. A pair that a
    sample has rarely is judged by how often its second character occurs there at all.
    """
    models = []
    for chosen in ("random", "not random"):
        counts = {(r.a, r.b): r["count"] for r in _pairs(samples.where(chosen)).where(
            F.col("a").isin(*ALPHABET) & F.col("b").isin(*ALPHABET)).collect()}
        whole = len(ALPHABET) + sum(counts.values())
        single = {b: (1 + sum(counts.get((a, b), 0) for a in ALPHABET)) / whole for b in ALPHABET}
        after = {a: sum(counts.get((a, b), 0) for b in ALPHABET) for a in ALPHABET}
        models.append([math.log((counts.get((a, b), 0) + SMOOTHING * single[b]) / (after[a] + SMOOTHING))
                       for a in ALPHABET for b in ALPHABET])
    return [x - y for x, y in zip(*models)]


def labelled_strings(documents: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(value, random): what the rules find, and long words of letters, in about ``limit`` documents."""
    count = max(1, documents.count())
    text = (documents.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * limit / count)
            .select(F.coalesce("text", F.lit("")).alias("text")))
    secrets = text.select(F.explode(rule_spans(F.col("text"))["value"]).alias("value"), F.lit(True).alias("random"))
    words = text.select(F.explode(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0))).alias("value"))
    return secrets.unionByName(words.select("value", F.lit(False).alias("random")))


def _ratio(value: Column, ratios: Column) -> Column:
    """The mean log-likelihood ratio over the string's pairs of characters."""
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1)))
    steps = F.sequence(F.lit(1), F.length(value) - 1)
    return F.aggregate(steps, F.lit(0.0), lambda total, i: total + F.element_at(
        ratios, (place(i) - 1) * len(ALPHABET) + place(i + 1))) / (F.length(value) - 1)


def find_secrets(documents: DataFrame, samples: DataFrame | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, base and spans of each row: what the rules find, and that together with what the models add.

    Spans are arrays of (start, rank, end, kind, value), in code points, ends exclusive, by start and then kind. Null
    and empty texts have none. Repeated rows and ids stay; other columns are ignored. ``samples`` (value, random)
    trains the models; by default it is drawn from the documents.
    """
    ratios = F.lit(log_ratios(labelled_strings(documents) if samples is None else samples))
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", rule_spans(text).alias("base"),
                             _matches(text, len(RULES), MODEL, CANDIDATE, 0, 20).alias("other"))
    apart = lambda x: ~F.exists("base", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"]))
    more = F.filter("other", lambda x: (_ratio(x["value"], ratios) >= threshold) & apart(x))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", more)).alias("spans"))


def _written(spans: str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_digests(documents: DataFrame) -> DataFrame:
    """doc_id, the number of spans of each rule, a digest of these spans, and all spans as text."""
    found = find_secrets(documents)
    counts = [_count(kind) for kind, *_ in RULES]
    return found.select("doc_id", *counts, F.sha2(_written("base"), 256).alias("base_sha256"),
                        _written("spans").alias("spans"))

"""Term counts and divergences against a plain version, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np

from mrrkit.llm.source_divergence import sort_pointers, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows: list, least: int, best: int) -> list:
    counts: dict = defaultdict(Counter)
    documents: dict = defaultdict(Counter)
    for text, lang, source in [[x or "" for x in r] for r in rows]:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang, source in counts:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count: Counter) -> dict:
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        p, whole = shares(counts[lang, source]), shares(sum(sources.values(), Counter()))
        pairs = [(s, sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept))
                 for s, q in [(s, shares(c)) for s, c in sources.items() if s != source]]
        terms = [(t, (p[t] - whole[t]) ** 2 // (p[t] + whole[t])) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
        for part, found, limit in (("pair", pairs, len(pairs)), ("term", terms, best)):
            found.sort(key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, *x, rank) for rank, x in enumerate(found[:limit], 1)]
    return sorted(out)


def test_divergence_matches_the_plain_version(spark):
    rng = random.Random(3)
    words = [a + b for a, b in product(("Über", "straße", "internation", "a", "x" * 20, "日本"), ("al", "alization", "", "é", "Z"))]
    rows: list = [(" ".join(rng.choice(words[i % 7:]) + rng.choice(("", ",", "1", "\n")) for _ in range(rng.randint(0, 30))),
                   ("en", "de", None)[i % 3], ("web", "news", "", None, "wiki")[i % 5]) for i in range(300)]
    rows += [(None, "en", "silent"), ("12 34 \x00", "xx", "a"), ("", "xx", "b"), ("once", "fr", "only"), ("a " * 50_000, "de", "web")]
    rows += rows[:20]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string")
    found = source_divergence(table, least_documents=4, best=3)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, 4, 3)
    assert source_divergence(table.where("false")).count() == 0


def test_pointers_are_sorted_by_their_terms():
    rng = random.Random(1)
    terms = [bytes(rng.choices(b"ab\xc3", k=rng.randint(1, 30))) for _ in range(3000)] + [b"a" * n for n in range(1, 40)] * 3
    data = np.frombuffer(b" ".join(terms) + b" " * 9, dtype=np.uint8)
    sizes = np.array([len(t) for t in terms])
    order, first = sort_pointers(data, np.cumsum(sizes + 1) - sizes - 1, sizes)
    assert [terms[i] for i in order] == sorted(terms)
    assert [terms[order[i]] for i in first] == sorted(set(terms))

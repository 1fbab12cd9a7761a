"""The similarity join against brute force, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from mrrkit.llm.jaccard_join import similar_documents

WORDS = [a + b for a in ("ba", "de", "fi", "go", "lu", "ma") for b in ("ka", "ston", "ver", "lin", "po")]


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 4]) for i in range(len(words) - 3)) or frozenset([tuple(words)] if words else [])


def expected(rows: list) -> list:
    """(doc_id, set size, component) by comparing all texts with each other."""
    sets = [shingles(text) for _, text in rows]
    component = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y) and component[i] != component[j]:
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    least: dict = {}
    for (doc_id, _), c in zip(rows, component):
        least[c] = min(least.get(c, doc_id), doc_id)
    return sorted((doc_id, len(s), least[c]) for (doc_id, _), s, c in zip(rows, sets, component))


def edited(rng: random.Random, words: list, edits: int) -> str:
    out = list(words)
    for _ in range(edits):
        place = rng.randrange(len(out))
        out[place:place + rng.randint(0, 1)] = [rng.choice(WORDS)] * rng.randint(0, 2)
    return " ".join(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_brute_force(spark, seed):
    rng = random.Random(seed)
    passage = [rng.choice(WORDS) for _ in range(60)]
    texts: list = [None, "", " \n\t", "One", "one", "one two three", "a b c d", "a b  C\nd", "z" * 100_000]
    for size in (12, 40, 150, 400):
        original = [rng.choice(WORDS) for _ in range(size)]
        texts += [edited(rng, original, rng.randint(0, size // 15 + 1)) for _ in range(60)]
    # Texts that are mostly a passage that others have, too.
    texts += [" ".join(passage + [rng.choice(WORDS) for _ in range(rng.randint(0, 14))]) for _ in range(60)]
    texts += texts[20:40]
    rows = list(enumerate(texts, 5)) + [(7, texts[30]), (7, texts[30])]
    found = similar_documents(spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, id string, n int"))
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert similar_documents(spark.createDataFrame([], schema)).count() == 0
    text = "one two three four five"
    rows = [(None, text), (4, text), (None, "other words"), (None, None)]
    found = similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.component_id or 0, r.n_shingles) for r in found) == [(0, 0), (0, 1), (4, 2), (4, 2)]

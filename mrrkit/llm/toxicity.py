"""Toxicity of whole texts: a learned lexicon, found in spite of misspellings, and weighed by its context.

1. The lexicon comes from labelled documents: whole words, and stems that many words begin with, which occur in toxic
   documents more often than chance could explain. The terms form a trie.
2. Words are read by the product of the trie and a Levenshtein automaton for one edit. Its states are sets of
   (trie node, edits so far), made when a word first needs them and kept, so a word costs a few look-ups and most
   words end after a few letters. Short terms must match exactly, and so must stems.
3. Each hit is weighed by the words around it. Between quotation marks, or after a word that reports speech, it counts
   as a quotation; near other hits it counts as abuse.
4. A logistic regression on the documents' sums gives the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.logistic import fit_logistic
from mrrkit.llm.shared import held_out, labelled_sample, map_batches, pieces_of, slices, stored

#: The lexicon and the model are learned from at most so many labelled documents.
SAMPLE_DOCUMENTS = 20_000
#: Terms at least this long may have one edit; stems have so many letters.
EDITABLE, STEMS = 5, range(4, 9)
#: Words on either side of a hit that count as its context.
WINDOW = 8
QUOTES = "\"'`«»“”„‘’‹›"
REPORTING = {
    "said", "says", "say", "called", "calls", "wrote", "writes", "quote", "quoted", "quotes", "word", "words", "term",
    "sagte", "sagt", "schrieb", "wort", "zitat", "dit", "écrit", "mot", "terme", "dijo", "dice", "escribió", "palabra",
}
#: White space besides blanks and line feeds; it parts words just as they do.
OTHER_SPACES = [chr(i) for i in range(0x3001) if chr(i).isspace() and chr(i) not in " \n"]
TOXIC_FROM = 0.7
STORED_WORDS = 400_000

Term = tuple[str, bool, float]  # text, whether words may go on after it, weight


def plain(word: str) -> str:
    """A word in small letters, without what stands around it."""
    word = word.lower()
    while word and not word[0].isalnum():
        word = word[1:]
    while word and not word[-1].isalnum():
        word = word[:-1]
    return word


def _with_blanks(text: str) -> str:
    """The text with a blank for every other white space but line feeds."""
    for space in OTHER_SPACES:
        text = text.replace(space, " ")
    return text


class Lexicon:
    """The product of a trie of terms and a Levenshtein automaton, made as words are read."""

    def __init__(self, terms: list[Term]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[int]] = [[]]
        for number, (text, *_) in enumerate(terms):
            node = 0
            for letter in text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                node = self.children[node][letter]
            self.ends[node].append(number)
        self.start = self._closed({(0, 0)})
        self.steps: dict[frozenset, dict[str, frozenset]] = {}
        self.words: dict[str, tuple[float, bool] | None] = {}

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """With the states that a letter missing from the word leads to."""
        missing = {(child, 1) for node, edits in states if not edits for child in self.children[node].values()}
        return frozenset(states | missing)

    def _step(self, states: frozenset, letter: str) -> frozenset:
        """After one more letter: it fits, stands for another one, or is one too many."""
        out = {(self.children[node][letter], edits) for node, edits in states if letter in self.children[node]}
        for node, edits in states:
            if not edits:
                out |= {(child, 1) for child in self.children[node].values()} | {(node, 1)}
        return self._closed(out)

    def find(self, word: str) -> tuple[float, bool] | None:
        """The weight of the heaviest term that the word is, and whether it is misspelled."""
        states, found = self.start, []
        node = 0
        for letter in word:
            known = self.steps.setdefault(states, {})
            if letter not in known:
                known[letter] = self._step(states, letter)
            states = known[letter]
            if node is not None:
                node = self.children[node].get(letter)
                found += [(self.terms[i][2], False) for i in (self.ends[node] if node else []) if self.terms[i][1]]
            if not states:
                break
        for end, edits in states:
            found += [(weight, bool(edits)) for text, stem, weight in (self.terms[i] for i in self.ends[end])
                      if not stem and (not edits or len(text) >= EDITABLE and len(word) >= EDITABLE)]
        return max(found, key=lambda x: (not x[1], x[0]), default=None)

    def __getitem__(self, word: str) -> tuple[float, bool] | None:
        if word not in self.words:
            if len(self.words) >= STORED_WORDS:
                self.words.clear()
                self.steps.clear()
            self.words[word] = self.find(plain(word))
        return self.words[word]


def _quoted(words: list[str], numbers: np.ndarray, i: int, begin: int, end: int) -> bool:
    """Whether the words around word ``i`` of a text show it as a quotation."""
    before = [words[n] for n in numbers[max(begin, i - WINDOW): i]]
    after = [words[n] for n in numbers[i + 1: min(end, i + 1 + WINDOW)]]
    own = words[numbers[i]]
    opened = any(word[0] in QUOTES for word in [*before, own])
    closed = any(word.rstrip(" \n.,;:!?")[-1:] in [*QUOTES] for word in [own, *after])
    return opened and closed or any(plain(word) in REPORTING for word in before[-3:])


def evidence(lexicon: Lexicon, texts: list[str]) -> np.ndarray:
    """For each text: the weight of abusive and of quoted hits, and the heaviest window, all as logarithms."""
    texts = [_with_blanks(text) for text in texts]
    out = np.zeros((len(texts), 3))
    data = np.frombuffer("\n".join([*texts, ""]).encode(), dtype=np.uint8)
    cuts = np.concatenate([[0], np.flatnonzero((data == 32) | (data == 10)) + 1])
    numbers, words = pieces_of(data, cuts)
    hits = [lexicon[word] for word in words]
    places = np.flatnonzero(np.array([hit is not None for hit in hits], dtype=bool)[numbers]) if words else []
    first = np.searchsorted(cuts, np.cumsum([0, *[len(text.encode()) + 1 for text in texts]]))
    owners = np.searchsorted(first, places, "right") - 1
    for text in np.unique(owners):
        own = places[owners == text]
        found = [hits[n] for n in numbers[own]]
        weights = np.array([weight * (0.7 if misspelled else 1) for weight, misspelled in found])
        quoted = np.array([_quoted(words, numbers, i, first[text], first[text + 1]) for i in own.tolist()])
        sums = np.concatenate([[0], np.cumsum(weights * ~quoted)])
        around = sums[np.searchsorted(own, own + WINDOW, "right")] - sums[np.searchsorted(own, own - WINDOW)]
        out[text] = sums[-1], weights[quoted].sum(), around.max()
    return np.log1p(out)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of either label each word and each possible stem occurs; "" counts the documents."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for part in slices(batches, "text"):
        for text, y in zip(part.column("text").to_pylist(), part.column("y").to_pylist()):
            words = {plain(word) for word in set(text.split())}
            counts[y].update({""} | {word for word in words if len(word) > 2}
                             | {f"{word[:n]}*" for word in words for n in STEMS if len(word) > n})
    terms = sorted(set(counts[0]) | set(counts[1]))
    for i in range(0, len(terms), 100_000):
        some = terms[i: i + 100_000]
        yield pa.RecordBatch.from_pydict({"term": some, "toxic": pa.array([counts[1][t] for t in some], pa.int64()),
                                          "clean": pa.array([counts[0][t] for t in some], pa.int64())})


def _without_copies(sample: DataFrame) -> DataFrame:
    """One of the texts that share their least or greatest long word, by hash: copies say nothing new about a word."""
    words = F.transform(F.regexp_extract_all("text", F.lit(r"\p{L}{10,}"), F.lit(0)), lambda word: F.xxhash64(word))
    hashed = sample.select("text", "y", F.when(F.size(words) > 0, words).otherwise(F.array(F.xxhash64("text"))).alias("h"))
    return (hashed.withColumn("least", F.array_min("h")).withColumn("greatest", F.array_max("h")).drop("h")
            .dropDuplicates(["least"]).dropDuplicates(["greatest"]).select("text", "y"))


def learn_lexicon(sample: DataFrame) -> list[Term]:
    """The terms that occur in toxic documents of ``sample`` (text, y) more often than chance explains.

    A term's documents are toxic by chance as often as all are. The bound on how likely its own share is then,
    exp(-n KL), must stay below one in as many as there are terms. Every term that passes is used. Words that may be
    misspelled stand beside the stems that they begin with, which match exactly only.
    """
    counts = stored(map_batches(_without_copies(sample), _terms, "term string, toxic long, clean long")
                    .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "terms")
    whole = counts.where("term = ''").first()
    if whole is None or not whole.toxic or not whole.clean:
        return []
    often = counts.where("term <> '' and toxic + clean >= 3")
    chance = whole.toxic / (whole.toxic + whole.clean)
    n = F.col("toxic") + F.col("clean")
    share = F.col("toxic") / n
    surprise = F.col("toxic") * F.log(share / chance) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - chance))).otherwise(0)
    found = (often.where(share > 0.5).withColumn("surprise", surprise)
             .where(F.col("surprise") > math.log(max(2, often.count())) + 1)
             .orderBy(F.desc("surprise"), F.col("term").endswith("*"), F.desc(F.length("term")), "term")
             .collect())  # words of a bounded sample
    terms: dict[str, Term] = {}
    beside: list[Term] = []
    seen: Counter = Counter()
    for row in found:
        stem = row.term.rstrip("*")
        weight = math.log((row.toxic + 0.5) / (whole.toxic + 1)) - math.log((row.clean + 0.5) / (whole.clean + 1))
        if any(f"{stem[:n]}*" in terms for n in STEMS) or row.toxic < 1.2 * seen[row.term]:
            if row.term == stem and len(stem) >= EDITABLE:
                beside.append((stem, False, weight))
            continue  # a stem or a longer word that is known already says as much about words without an error
        terms[row.term] = (stem, row.term != stem, weight)
        for size in STEMS:
            if size < len(stem) or size == len(stem) and row.term == stem:
                seen[f"{stem[:size]}*"] += row.toxic
    return list(terms.values()) + beside


def _with_evidence(texts: DataFrame, terms: list[Term], columns: str) -> DataFrame:
    """The columns of ``texts`` named in ``columns``, and the evidence found in column ``text``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)  # the words it remembers go when the task ends
        for part in slices(batches, "text"):
            found = evidence(lexicon, [text or "" for text in part.column("text").to_pylist()])
            kept = [part.column(c) for c in part.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*kept, *[pa.array(x) for x in found.T]],
                                             names=[*[c for c in part.schema.names if c != "text"],
                                                    "abuse", "quoted", "heaviest"])

    return map_batches(texts, read, f"{columns}, abuse double, quoted double, heaviest double")


def score_toxicity(documents: DataFrame, labels: DataFrame, parts: int = 3, part: int = 1,
                   limit: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """doc_id, held_out, score and predicted for each row of ``documents`` (doc_id, text).

    ``labels`` (doc_id, toxic) are learned from where crc32 of the id isn't ``part`` modulo ``parts``, at most
    ``limit`` of them; the other rows are marked ``held_out``. A score looks at nothing but the text. Null and empty
    texts are scored as texts without hits; repeated rows and ids stay; other columns are ignored. Without labels of
    both kinds every score is 0.5.
    """
    sample = stored(labelled_sample(documents, labels, "toxic", ~held_out("doc_id", parts, part), limit), "labelled")
    terms = learn_lexicon(sample)
    rows = _with_evidence(sample.select("y", "text"), terms, "y int").collect()  # numbers of at most ``limit`` texts
    x = np.array([[r.abuse, r.quoted, r.heaviest] for r in rows]).reshape(-1, 3)
    weights = fit_logistic(x, np.array([r.y for r in rows])).tolist()
    found = _with_evidence(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), terms, "doc_id long")
    total = sum((F.col(c) * w for c, w in zip(("abuse", "quoted", "heaviest"), weights)), F.lit(weights[-1]))
    return (found.withColumn("score", 1 / (1 + F.exp(-total)))
            .select("doc_id", held_out("doc_id", parts, part).alias("held_out"), "score",
                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))

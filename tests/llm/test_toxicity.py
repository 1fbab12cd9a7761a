"""The learned lexicon on made-up insults: nonsense words stand for them."""

from __future__ import annotations

import random

from mrrkit.llm.toxicity import Lexicon, evidence, learn_lexicon


def test_any_white_space_parts_words():
    lexicon = Lexicon([("zwockel", False, 2.0)])
    found = evidence(lexicon, [f"you{space}zwockel{space}there" for space in " \n\t\r\xa0\u2003\u3000"])
    assert found[0, 0] > 0 and (found == found[0]).all()


def test_words_may_be_misspelled_although_their_stem_is_known(spark):
    rng = random.Random(4)
    texts = []
    for i in range(400):
        words = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(20)]
        if i % 4 == 0:
            words[5] = "zwockels" if i % 40 == 0 else "zwockel"
        texts.append((" ".join(words), int(i % 4 == 0)))
    terms = learn_lexicon(spark.createDataFrame(texts, "text string, y int"))
    lexicon = Lexicon(terms)
    assert any(stem for _, stem, _ in terms) and not lexicon["zwockelish"][1]
    assert all(lexicon[word] and lexicon[word][1] for word in ("zw0ckel", "zwokel", "wockel"))

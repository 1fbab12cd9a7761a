"""Target weights of the corpus mix at every level of its tree."""

from __future__ import annotations

import corpus_pipeline
from mrrkit.llm.mixing import mix_sources, n_words
from mrrkit.llm.queries import language_mix


def test_large_sources_shrink_and_shortages_stay_among_siblings(spark):
    """Weights 9 : 3 : 1 of the square roots; the least source is full after two passes, and its siblings take the rest."""
    rows = spark.range(9100).selectExpr(
        "id as doc_id", "'a b c d' as text", "if(id < 4550, 'en', 'de') as lang",
        "case when id % 4550 < 4050 then 'large' when id % 4550 < 4500 then 'middle' else 'small' end as source")
    taken = {(r.lang, r.source): r["count"] for r in language_mix(rows).groupBy("lang", "source").count().collect()}
    whole = {lang: sum(n for (own, _), n in taken.items() if own == lang) for lang in ("en", "de")}
    assert abs(whole["en"] / whole["de"] - 0.55 / 0.175) < 0.01
    assert taken["de", "small"] == 100 and taken["de", "middle"] > 450 and taken["de", "large"] < 0.8 * whole["de"]


def test_words_are_counted_between_any_white_space(spark):
    texts = [None, "", " \n\t", "a b\n", "\ta  b\r\nc", "漢字"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r[0] for r in rows.orderBy("doc_id").select(n_words("text")).collect()] == [len((t or "").split()) for t in texts]


def test_texts_without_words_and_columns_with_the_names_used_inside(spark):
    """Made-up rows: a source of empty texts only, a repeated row, and columns called as those of the mix."""
    names = ["n_tokens", "epoch", "rest", "cut", "at", "whole", "place", "bin", "document", "n_removed", "n_lines", "_row", "line"]
    rows = [(1, "a b", "en", "x"), (1, "a b", "en", "x"), (2, None, "en", "void"), (3, "", "en", "void"), (None, "c d", None, None)]
    docs = spark.createDataFrame([(*row, *names) for row in rows],
                                 "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    mixed = mix_sources(docs, {"source": docs.source}, {})
    assert mixed.columns == [*docs.columns, "n_tokens_", "epoch_"]
    assert sorted(map(str, mixed.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert mix_sources(docs.limit(0), {"source": docs.source}, {}).count() == 0
    assert corpus_pipeline.mix(spark, docs, "").columns == docs.columns
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == len(rows)

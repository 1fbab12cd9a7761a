"""The corpus operators with production parameters, over the tables of a source folder.

Each function takes a session and a folder that holds ``documents.parquet``, ``labels.parquet`` and
``embeddings.parquet``, and covers the whole table it is meant for. Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.byte_bpe import round_trip_digests
from mrrkit.llm.centroid_clusters import cluster_vectors
from mrrkit.llm.jaccard_join import similar_documents
from mrrkit.llm.line_dedup import remove_repeated_lines
from mrrkit.llm.metric_search import largest_inner_products
from mrrkit.llm.mixing import mix_sources
from mrrkit.llm.near_duplicates import near_duplicates
from mrrkit.llm.permutation_search import nearest_by_cosine
from mrrkit.llm.quality import score_quality
from mrrkit.llm.secrets import secret_digests
from mrrkit.llm.source_divergence import source_divergence
from mrrkit.llm.token_files import token_files_round_trip
from mrrkit.llm.toxicity import score_toxicity

#: Weights of languages in the mix.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.175, "fr": 0.175, "es": 0.1}
#: Domains and sources weigh the square root of the share that they have, so that large ones don't crowd out the others.
TEMPERS = {"domain": 0.5, "source": 0.5}


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_mix(documents: DataFrame) -> DataFrame:
    """``documents`` mixed by domain (articles have several lines, notes have one), language and source."""
    levels = {"domain": F.when(F.col("text").contains("\n"), "article").otherwise("note"),
              "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(documents, levels, {"lang": LANGUAGE_WEIGHTS}, tempers=TEMPERS)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_toxicity(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return near_duplicates(table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_quality(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return token_files_round_trip(table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def exact_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return largest_inner_products(table(spark, source_dir, "embeddings"))


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    return round_trip_digests(table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def approximate_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    return nearest_by_cosine(table(spark, source_dir, "embeddings"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents the mix takes, once for each pass that takes them."""
    mixed = language_mix(table(spark, source_dir, "documents").select("doc_id", "text", "lang", "source"))
    return mixed.select("doc_id", "lang", "source", "epoch", "n_tokens")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    return secret_digests(table(spark, source_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return (remove_repeated_lines(table(spark, source_dir, "documents"))
            .select("doc_id", "n_lines", "n_removed", "text"))


def similar_document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return similar_documents(table(spark, source_dir, "documents"))


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return cluster_vectors(table(spark, source_dir, "embeddings"))


def divergence_of_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_divergence(table(spark, source_dir, "documents"))

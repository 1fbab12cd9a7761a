"""The corpus pipeline: from raw documents to token ids, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage before has kept, and the
source folder, and returns a DataFrame; ``run`` writes each result to the shared folder and hands it to the next stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.byte_bpe import encode_texts
from mrrkit.llm.line_dedup import is_blank, remove_repeated_lines
from mrrkit.llm.near_duplicates import near_duplicates
from mrrkit.llm.queries import language_mix, table, tokenizer_file
from mrrkit.llm.shared import free_name, stored
from mrrkit.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model predicts to be toxic go. Rows without doc_id can't be told apart and stay."""
    toxic = score_toxicity(docs, table(spark, sf_dir, "labels")).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeated lines go after their first place; so do documents of which only blank lines are left."""
    left = remove_repeated_lines(docs)
    return left.where((F.col(free_name("n_removed", docs)) == 0) | ~is_blank("text")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays, and one of rows that repeat both doc_id and text."""
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    left = hashed.join(near_duplicates(docs).where("not kept").select("doc_id", "text_hash").distinct(),
                       ["doc_id", "text_hash"], "left_anti")
    again = hashed.where("doc_id is not null").groupBy("doc_id", "text_hash").count().where("count > 1").drop("count")
    once = left.join(again, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return left.join(again, ["doc_id", "text_hash"], "left_anti").unionByName(once).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Languages are brought to their target weights; a document may be taken in more than one pass."""
    return language_mix(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, token ids and the byte offset of each token."""
    return encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

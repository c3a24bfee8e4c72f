"""From raw documents to encoded training tokens.

Each stage works on the documents that the one before it kept. ``run`` applies
them in order and stores each stage's documents on shared storage, so a lost
executor costs at most one stage's work.

Rows without a ``doc_id`` can't be named by a stage's findings: they pass every
filter but the mixture's draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from selleratlas.llm.mixture_raking import mixed_documents
from selleratlas.llm.quality_trees import quality_scores
from selleratlas.llm.shingle_join import similar_documents
from selleratlas.llm.storage import if_small, stored, table
from selleratlas.llm.template_leaks import leaked_items
from selleratlas.llm.token_blocks import read_token_blocks, write_token_blocks
from selleratlas.session import shared_work_dir


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` was found."""
    return docs.join(if_small(stored(found.select("doc_id").distinct(), "dropped-ids")), "doc_id", "left_anti").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops what the quality classifier rejects; rows that share an id stay if one of them is good."""
    scores = quality_scores(docs, table(spark, folder, "labels"))
    return _without(docs, scores.groupBy("doc_id").agg(F.max("predicted").alias("good")).where("good = 0"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document, that of the smallest id, of each group of near copies, and one of equal rows."""
    groups = similar_documents(docs)
    kept = _without(docs, groups.where("doc_id <> component_id"))
    keyed = kept.withColumn("_key", F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.coalesce("text", F.lit(""))))
    repeated = if_small(stored(keyed.groupBy("_key").count().where("count > 1").select("_key"), "repeated-rows"))
    once = keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return keyed.join(repeated, "_key", "left_anti").unionByName(once).select(*docs.columns)


def unleaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold benchmark items, also with other values."""
    return _without(docs, leaked_items(docs, table(spark, folder, "benchmark")))


def balanced_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Samples documents so that no source, language or topic prevails."""
    return mixed_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the token blocks and lists each document's place in them, with a checksum of the ids read back."""
    path = shared_work_dir(spark, "training-tokens")
    write_token_blocks(docs, path)
    return read_token_blocks(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


STAGES = [
    ("quality", good_documents),
    ("near_copies", distinct_documents),
    ("benchmark_leaks", unleaked_documents),
    ("mixture", balanced_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the ``documents`` of ``folder``; returns the last one's list."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)

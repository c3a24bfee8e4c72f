"""Each operator applied to the whole tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from selleratlas.llm.chat_snapshots import format_chats
from selleratlas.llm.lexical_search import best_documents
from selleratlas.llm.license_scan import find_licenses
from selleratlas.llm.mixture_raking import mixed_documents
from selleratlas.llm.page_text import main_texts
from selleratlas.llm.projection_dedup import near_copy_vectors
from selleratlas.llm.quality_trees import quality_scores
from selleratlas.llm.secret_scan import find_secrets
from selleratlas.llm.shingle_join import similar_documents
from selleratlas.llm.storage import table
from selleratlas.llm.template_leaks import leaked_items
from selleratlas.llm.text_scores import text_scores
from selleratlas.llm.token_blocks import read_token_blocks, write_token_blocks
from selleratlas.llm.whitening import whitened_vectors
from selleratlas.session import shared_work_dir


def token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens start in the encoded corpus, with a checksum of the ids read back."""
    path = shared_work_dir(spark, "token-blocks")
    write_token_blocks(table(spark, folder, "documents"), path)
    return read_token_blocks(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies: three-word shingles that agree to 90 percent."""
    return similar_documents(table(spark, folder, "documents"), width=3, percent=90)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of the logged conversations that no other continues."""
    return format_chats(table(spark, folder, "conversations"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many credentials of each kind stand in each document, and where."""
    found = find_secrets(table(spark, folder, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", of("assign"), of("access"), of("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document's lines or paragraphs state, and where."""
    found = find_licenses(table(spark, folder, "documents"))
    return found.select("doc_id", F.size("licenses").alias("n_notices"), F.array_sort(F.array_distinct("licenses.license")).alias("names"), "licenses")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be good text."""
    return quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def sampled_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mixture in which no source, language or topic prevails."""
    return mixed_documents(table(spark, folder, "documents")).select("doc_id", "source", "lang")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark items, as they are or with other values."""
    return leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_copy_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copy vectors, with the one to keep."""
    return near_copy_vectors(table(spark, folder, "embeddings"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is under a model of the corpus, beside its word-frequency score."""
    return text_scores(table(spark, folder, "documents"))


def searched_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item, best first."""
    return best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates on the main components, each of unit variance."""
    return whitened_vectors(table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what its site puts around it."""
    return main_texts(table(spark, folder, "pages"))

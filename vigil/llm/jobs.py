"""Jobs that apply the operators to the text tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.bloom_lm import score_texts
from vigil.llm.compression_quality import fit_quality, held_out, score_quality
from vigil.llm.decontamination import find_leaks
from vigil.llm.html_text import main_text
from vigil.llm.line_dedup import drop_repeated_lines
from vigil.llm.packing import pack_documents, with_byte_tokens
from vigil.llm.passage_dedup import drop_repeated_passages
from vigil.llm.set_join import similar_documents
from vigil.llm.vector_search import nearest_vectors
from vigil.llm.warc import archive_pages

#: A text is kept if its quality score is at least this.
GOOD = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The quality labels, without those of the documents held out for testing."""
    return _table(spark, folder, "labels").where(~held_out(F.col("doc_id"), 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a fifth of the labels is held out to measure accuracy."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, training_labels(spark, folder)))
    return scored.select("doc_id", held_out(F.col("doc_id"), 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with one copy left of every line that repeats exactly or nearly."""
    return drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates: texts that share three quarters of their five-word shingles."""
    return similar_documents(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 to 8,192 byte-level tokens."""
    return pack_documents(with_byte_tokens(_table(spark, folder, "documents")))


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in training documents: one row for each document and item."""
    found = find_leaks(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(_table(spark, folder, "pages"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a model of the corpus; a fifth of the documents is held out."""
    return score_texts(_table(spark, folder, "documents"), held_out(F.col("doc_id"), 1))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth one."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, read back from the archives written for all pages."""
    return archive_pages(_table(spark, folder, "pages"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document repeats from smaller ones in passages of 13 words or more, and a digest of the rest."""
    left = drop_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))

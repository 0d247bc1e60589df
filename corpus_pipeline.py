"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), works on all that the one before it kept
and returns a DataFrame; ``run`` writes it as Parquet and hands the written table
to the next.  All but the last stage return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.compression_quality import fit_quality, score_quality
from vigil.llm.decontamination import find_leaks
from vigil.llm.jobs import GOOD, training_labels
from vigil.llm.line_dedup import drop_repeated_lines
from vigil.llm.packing import pack_documents, with_byte_tokens
from vigil.llm.set_join import similar_documents
from vigil.llm.tables import Workspace


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = fit_quality(spark.read.parquet(f"{folder}/documents.parquet"), training_labels(spark, folder))
    return score_quality(docs, model).where(F.col("score") >= GOOD).select(*docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one copy of every repeated line, and the documents that still have text."""
    kept = drop_repeated_lines(docs).where("removed_lines = 0 or trim(text) != ''")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates."""
    groups = similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    found = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's place in the training sequences."""
    return pack_documents(with_byte_tokens(docs))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", distinct_lines),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    work = Workspace(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, folder))
    return docs

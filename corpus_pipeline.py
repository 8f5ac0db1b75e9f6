"""Prepares a document corpus for training a language model.

Each stage takes the documents that the one before it kept and writes what it keeps, so a failed run
loses one stage at most.  The last stage turns the texts into piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.llm.decontamination import without_benchmark_items
from agrolens.llm.piece_encoding import encoded_documents
from agrolens.llm.quality_rules import breaks_policy, quality_ledger
from agrolens.llm.secret_scan import redact, secret_spans
from agrolens.llm.simhash import one_of_each_group
from agrolens.session import work_path
from agrolens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that break no rule of the standard policy."""
    # In a struct, the columns of ``docs`` can have any names.
    ledger = quality_ledger(docs.select("text", F.struct("*").alias("row")))
    return ledger.where(~breaks_policy("standard")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over four-word shingles differ in at most four bits."""
    return one_of_each_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark_items(docs, read_table(spark, source_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked and the text length, if there, brought up to date."""
    clean = docs.withColumn("text", redact(F.col("text"), secret_spans(F.col("text"))))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encoded_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written to the session's shared folder."""
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"stage-{number}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""From raw documents to tokens: quality rules, de-duplication, decontamination, encoding.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)``; all but the last
return rows with the columns of ``documents``. ``run`` stores the result of every step in the
session's shared work folder, so that a lost executor never sends it back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfit.llm import byte_pairs, decontamination, near_duplicates, quality, repeated_spans
from gridfit.llm.staging import staged
from gridfit.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.good_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def repeat_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without long passages that also stand elsewhere."""
    short = repeated_spans.shortened_documents(docs)
    if "n_chars" in short.columns:
        short = short.withColumn("n_chars", F.length("text").cast(short.schema["n_chars"].dataType))
    return short


def benchmark_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ranks = byte_pairs.read_ranks(spark, byte_pairs.default_rank_file())
    rows = byte_pairs.encode_texts(docs, ranks, decode=True)
    return rows.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                       F.col("data").cast("string").alias("text"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("repeat_removal", repeat_removal),
    ("benchmark_removal", benchmark_removal),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)

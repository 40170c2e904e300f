"""Turn raw documents into token ids for training, in five stages that each write their result.

A stage takes ``(spark, docs, folder)`` and works on every row that its predecessor kept. All but the last
return the columns of ``docs``. ``folder`` holds the tables that a stage needs besides the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pegwatch.llm import byte_bpe, decontaminate, exact_dedup, jaccard_join, language_id
from pegwatch.llm.tables import written


def recognised_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts whose language is in doubt."""
    return language_id.recognised(docs)


def one_exact_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of those that are the same but for white space."""
    return exact_dedup.without_copies(docs)


def one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group linked by a Jaccard similarity of 0.8 on five-word runs."""
    return jaccard_join.one_of_each_group(docs)


def no_benchmark_passage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, also with its parts reordered."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts that are left: ``doc_id, n_tokens, ids``."""
    encoded = byte_bpe.encode_texts(docs, byte_bpe.rank_file())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", recognised_language),
    ("exact copies", one_exact_copy),
    ("near copies", one_near_copy),
    ("benchmark passages", no_benchmark_passage),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``; each result is written below the checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs

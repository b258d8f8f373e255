"""Prepare a corpus for training: select, clean, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; its result is written
before the next stage reads it. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm.bpe import encode_documents
from paddock.llm.decontamination import without_leaks
from paddock.llm.line_dedup import drop_recurring_lines
from paddock.llm.ngram_join import one_per_group
from paddock.llm.quality import QualitySample
from paddock.llm.tables import written


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that resemble those labelled good."""
    return QualitySample(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")).documents()


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take recurring lines out of the texts; every document stays."""
    return drop_recurring_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return encode_documents(docs).select("doc_id", "token_ids")


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

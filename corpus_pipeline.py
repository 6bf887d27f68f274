"""From raw documents to token counts of a clean corpus, in stages that each write a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.benchmark_leaks import drop_leaked_documents
from martflow.llm.jobs import token_digests
from martflow.llm.line_duplicates import delete_repeated_runs
from martflow.llm.near_duplicates import keep_one_of_each_class
from martflow.llm.quality import keep_good_documents
from martflow.llm.text import stored
from martflow.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like those labelled good; junk and toxic ones go."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with only the first copy of every shared passage; empty ones go."""
    return delete_repeated_runs(docs).where(F.length("text") > 0)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_class(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked_documents(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number and digest of each document's tokens."""
    return token_digests(docs)


STAGES = [
    ("quality", quality),
    ("repeated_passages", repeated_passages),
    ("near_copies", near_copies),
    ("benchmark_passages", benchmark_passages),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each reads what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

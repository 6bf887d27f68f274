"""The operators of this package as jobs on the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.benchmark_leaks import benchmark_matches
from martflow.llm.line_duplicates import delete_repeated_runs
from martflow.llm.near_duplicates import near_duplicate_classes
from martflow.llm.page_text import main_text
from martflow.llm.personal_data import KINDS, personal_spans
from martflow.llm.quality import resample
from martflow.llm.ranked_search import search
from martflow.llm.scoring import text_scores
from martflow.llm.token_files import document_ids, id_checksums, with_starts, write_token_files
from martflow.llm.tokens import encode_documents
from martflow.llm.top_vectors import top_vectors
from martflow.session import fresh_dir
from martflow.sources.tables import read_table


def tokenizer_file(name: str = "piece_bpe_32k.model") -> str:
    """Path of a tokenizer's model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the text they decode to."""
    return token_digests(read_table(spark, data_dir, "documents"), model_file)


def token_digests(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of every text."""
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encode_documents(docs, model_file or tokenizer_file()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token ids of all documents to files, and list from there where each document's ids stand, with a checksum."""
    path = fresh_dir(spark, "token-ids")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer or tokenizer_file("word_bpe_49k.json"), end_id)
    return with_starts(id_checksums(document_ids(spark, path)), path).select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its importance weight and whether it is kept for training."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicate documents for every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents from which later copies of shared passages are deleted."""
    return delete_repeated_runs(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best other vectors for every hundredth vector of the table."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def best_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read_table(spark, data_dir, "pages"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of the training documents."""
    return text_scores(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: numbers by kind, all spans, and a digest of the strict ones."""
    docs = read_table(spark, data_dir, "documents")
    place = F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order"), "end", "kind", "strict")
    found = personal_spans(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set(place)).alias("spans"))
    strict = F.filter("spans", lambda s: s["strict"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    joined = docs.select("doc_id").join(found, "doc_id", "left")
    joined = joined.withColumn("spans", F.coalesce("spans", F.array().cast(joined.schema["spans"].dataType)))
    def number(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return joined.select("doc_id", *map(number, KINDS), F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

"""Named queries on a folder of text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.llm import language_mixture, licence_digests, line_dedup, merge_replay, mixing, page_text, secrets_scan, shingle_join, templates, text_divergence, token_counts


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that documents hold or name."""
    return licence_digests.document_licences(read_table(spark, source_dir, "documents"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return shingle_join.document_groups(read_table(spark, source_dir, "documents"))


def token_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of documents."""
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"))


def article_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of web pages."""
    return page_text.extract_text(read_table(spark, source_dir, "pages"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of documents."""
    return language_mixture.document_languages(read_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts of documents, and which to keep."""
    return text_divergence.document_quality(read_table(spark, source_dir, "documents"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of documents encoded as tokens and decoded again."""
    return merge_replay.encoded_documents(read_table(spark, source_dir, "documents"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passwords, keys and random strings in documents."""
    return secrets_scan.document_secrets(read_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark questions found in documents."""
    return templates.contaminated_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that others repeat."""
    return line_dedup.document_lines(read_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    return mixing.document_shares(read_table(spark, source_dir, "documents"))

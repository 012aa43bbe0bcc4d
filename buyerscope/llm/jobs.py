"""Runnable text jobs: one function per report, taking a session and a source folder.

``source`` holds ``documents.parquet``, ``benchmark.parquet``, ``labels.parquet``,
``pages.parquet`` and ``embeddings.parquet``, each a file or a folder. Every job reads
whole tables and returns one row per document, page or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscope.llm import byte_bpe, decontamination, languages, licences, near_duplicates, passages, repeated_lines, toxicity, vector_codes, web_archives
from buyerscope.session import run_dir


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    return passages.repeat_report(_table(spark, source, "documents"))


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    return byte_bpe.round_trip_digest(_table(spark, source, "documents"), byte_bpe.load())


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    return near_duplicates.find_groups(_table(spark, source, "documents"))


def licence_notices(spark: SparkSession, source: str) -> DataFrame:
    return licences.licence_report(_table(spark, source, "documents"))


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    return web_archives.archive_report(_table(spark, source, "pages"), f"{run_dir(spark, 'web-archives')}/archives")


def toxic_documents(spark: SparkSession, source: str) -> DataFrame:
    return toxicity.toxicity_report(_table(spark, source, "documents"), _table(spark, source, "labels"))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    return decontamination.leak_report(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    return languages.language_report(_table(spark, source, "documents"))


def compressed_vectors(spark: SparkSession, source: str) -> DataFrame:
    return vector_codes.code_report(_table(spark, source, "embeddings"))


def lines_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    return repeated_lines.repeated_line_report(_table(spark, source, "documents"))

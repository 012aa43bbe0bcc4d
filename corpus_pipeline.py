"""From raw documents to token ids: each stage works on all that the stage before has kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscope.llm import byte_bpe, decontamination, languages, near_duplicates, passages
from buyerscope.llm.scratch import Scratch


def drop_unclear_languages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep documents whose language is clear; their ``lang`` becomes the one found.

    Null texts and texts without letters go. Without any document of a known language
    there is nothing to learn from, and all documents stay as they are.
    """
    dictionaries = languages.learn_dictionaries(docs)
    if not dictionaries:
        return docs
    found = languages.identify(docs, dictionaries, languages.fit_margin(docs, dictionaries)).where("lang_clear")
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Of rows that are equal in every column one stays. Rows without an id and texts without
    words are in no group and stay. Equal rows and copies are both found by id, for which
    the texts are shuffled once.
    """
    copies = near_duplicates.find_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.repartition("doc_id").distinct().join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cut passages that an earlier document has out of the texts, whose layout stays as it is."""
    done = passages.remove_repeats(docs, layout=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    return done.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; null texts hold none."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{source}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text. A null text has no tokens."""
    codec = byte_bpe.load()
    keyed = docs.withColumn("key", F.struct("doc_id", F.sha2("text", 256).alias("text_sha256")))
    decoded = byte_bpe.encode(keyed, codec, key="key", decoded=True)
    return decoded.select(
        "key.doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.sha2("decoded", 256) == F.coalesce("key.text_sha256", F.sha2(F.lit(""), 256))).alias("round_trip"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", drop_unclear_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``source``, each written to shared storage and read again.

    What a stage has written is deleted when the next one is done.
    """
    store = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for _, stage in STAGES:
        docs = store.keep_only(store(stage(spark, docs, source)))
    return docs

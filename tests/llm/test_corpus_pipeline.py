"""The stages from raw documents to tokens, one by one, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOWELS = {"pt": "aoe", "de": "eiu"}


def prose(lang: str, seed: int, n: int = 120) -> str:
    """Invented words with the sounds of one language."""
    rng = random.Random(seed)
    consonants = {"pt": "lmnrsdçv", "de": "schtkwzg"}[lang]
    vocabulary = ["".join(rng2.choice(consonants) + rng2.choice(VOWELS[lang]) for _ in range(3)) for rng2 in map(random.Random, range(300))]
    return " ".join(rng.choices(vocabulary, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(lang, i), lang, "web", None) for i, lang in enumerate(["pt", "de"] * 20)]
    rows += [(40, None, "pt", None, None), (41, "", None, None, 0), (42, "123 456", "de", None, None)]
    rows += [(50, prose("pt", 50), None, "x", 1), (50, prose("pt", 50), None, "x", 1), (51, prose("pt", 50), None, "x", 1), (None, prose("de", 52), None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, " ".join(prose("pt", 50).split()[30:45])), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(rows) -> list:
    return sorted((r["doc_id"] for r in rows.collect()), key=lambda x: (x is None, x))


def test_unclear_languages_go(spark, docs, source):
    kept = corpus_pipeline.drop_unclear_languages(spark, docs, source)
    assert kept.columns == docs.columns and ids(kept) == [*range(40), 50, 50, 51, None]
    assert {r["lang"] for r in kept.where("doc_id >= 50").collect()} == {"pt"}


def test_all_documents_stay_where_no_language_is_known(spark, docs, source):
    unknown = docs.selectExpr("doc_id", "text", "cast(null as string) as lang", "source", "n_chars")
    assert corpus_pipeline.drop_unclear_languages(spark, unknown, source).count() == docs.count()


def test_one_of_each_group_and_of_equal_rows_stays(spark, docs, source):
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, source)
    assert kept.columns == docs.columns and ids(kept) == [*range(43), 50, None]


def test_texts_are_shuffled_once_to_drop_copies(spark, docs, source, capsys):
    rows = spark.createDataFrame(docs.collect(), SCHEMA)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more ids than can be sent to all tasks
    try:
        corpus_pipeline.keep_one_of_each_group(spark, rows, source).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"\) Exchange *\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert sum("text#" in columns for columns in shuffled) == 1


def test_passages_are_cut_and_layout_stays(spark, source):
    shared = prose("pt", 7, 20)
    rows = [(1, shared, "pt", None, None), (2, f"def f():\n    return 1\n\n{shared}\n\tend  of file\n", "pt", None, None), (3, "a\n b", None, None, None), (4, None, None, None, None)]
    done = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA), source).collect()}
    cut = "def f():\n    return 1\n\nend  of file\n"
    assert done == {1: (shared, len(shared)), 2: (cut, len(cut)), 3: ("a\n b", 4), 4: (None, None)}


def test_documents_with_benchmark_passages_go(spark, docs, source):
    assert ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, source)) == [*range(43), None]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_take_empty_tables(spark, docs, source, stage):
    assert stage(spark, docs.limit(0), source).collect() == []


def test_tokens_decode_to_the_text(spark, docs, source, ranks_path):
    done = corpus_pipeline.tokenize(spark, docs, source)
    assert done.count() == docs.count() and done.where("round_trip").count() == docs.count()
    assert {r["n_tokens"] for r in done.where("doc_id in (40, 41)").collect()} == {0}
    assert corpus_pipeline.tokenize(spark, docs.limit(0), source).collect() == []

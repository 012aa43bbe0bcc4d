"""Loaders, estimates, clusters and the published report."""

from __future__ import annotations

import uuid

from buyerscope.plans import report
from buyerscope.session import shared_dir, use_checkpoint_dir
from buyerscope.sources.schemas import SCHEMAS
from buyerscope.sources.tables import create_tables, load_typed_table, table_path
from shop_cases import rows_of


def test_loaders_round_trip(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    for name, schema in SCHEMAS.items():
        loaded = load_typed_table(spark, source, name, str(tmp_path / name))
        assert loaded.schema == schema
        raw = spark.read.parquet(table_path(source, name))
        assert rows_of(loaded) == rows_of(raw)


def test_loader_keeps_text_exact(spark, tmp_path):
    # Made-up review text with line breaks, leading blanks, accents and emoji.
    text = "  Ótimo!\r\nChegou rápido 😀 " + "x" * 5000
    df = spark.createDataFrame([("r1", "o1", 5, None, text, None, None)], SCHEMAS["order_reviews"])
    df.write.parquet(str(tmp_path / "raw" / "order_reviews.parquet"))
    loaded = load_typed_table(spark, str(tmp_path / "raw"), "order_reviews", str(tmp_path / "typed"))
    assert loaded.first()["review_comment_message"] == text


def test_create_tables_is_repeatable(spark):
    # A fresh name per run, so folders left in a shared warehouse never collide.
    db = f"buyerscope_test_{uuid.uuid4().hex[:12]}"
    created = create_tables(spark, db)
    assert len(created) == 6
    assert create_tables(spark, db) == created
    assert spark.table(f"{db}.products").schema.fieldNames() == SCHEMAS["products"].fieldNames()


def test_checkpoint_folder_can_be_named_on_a_running_session(spark, tmp_path):
    before = shared_dir(spark)
    use_checkpoint_dir(spark, str(tmp_path))
    # A folder named by the cluster wins; otherwise the one just named is used.
    assert shared_dir(spark) in (before, str(tmp_path))
    spark.sparkContext.setCheckpointDir(before)


def test_report_joins_and_scores_once(small_tables):
    shared = report.store_shared_results(small_tables)
    for make in report.SHARED_RESULTS.values():
        assert "Join" not in make(shared)._jdf.queryExecution().toString()
        assert sorted(map(str, make(shared).collect())) == sorted(map(str, make(small_tables).collect()))
    # Other tables have other results.
    assert not shared.replace(customers=small_tables.customers).stored

"""Incremental RFM refresh: batches upsert by person, repeats change nothing."""

from __future__ import annotations

from buyerscope.operators.key_filters import likely_rows
from shop_cases import  order


def test_rows_that_a_batch_cannot_name_are_dropped_before_joins(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, cast(id as string)) as k")
    wanted = rows.where("k is null or cast(k as int) % 100 = 0")
    kept = {r["k"] for r in likely_rows(rows, "k", wanted).collect()}
    assert kept >= {r["k"] for r in wanted.collect()} and len(kept) < 300
    assert likely_rows(rows, "k", wanted.limit(0)).count() == 0

"""Streaming jobs: final results equal the batch analyses, a restart resumes
where it stopped, and re-running with no new files changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from buyerscope import jobs
from buyerscope.plans import profile, retention, value
from buyerscope.sources.schemas import SCHEMAS
from buyerscope.sources.tables import read_table, table_path
from buyerscope.streaming import running
from shop_cases import rows_of


def _land(df, folder: str, parts: int, part: int) -> None:
    """Write slice ``part`` of ``df`` (split by a stable hash) as new files in ``folder``."""
    piece = df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == part)
    piece.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def landing(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "work")


def test_order_status_counts_resume(spark, small_tables, landing):
    folder, work = landing
    orders = small_tables.shop_orders
    for part in range(2):
        _land(orders, folder, 3, part)
    stream = running.read_table_stream(spark, folder, "shop_orders", max_files_per_trigger=1)
    running.run_order_status_counts(stream, f"{work}/result", f"{work}/ck")
    _land(orders, folder, 3, 2)
    stream = running.read_table_stream(spark, folder, "shop_orders", max_files_per_trigger=1)
    result = running.run_order_status_counts(stream, f"{work}/result", f"{work}/ck")
    expected = profile.order_status_breakdown(small_tables).select("order_status", "order_count")
    assert rows_of(result.read()) == rows_of(expected)
    # A restart without new files neither loses nor repeats rows.
    stream = running.read_table_stream(spark, folder, "shop_orders")
    again = running.run_order_status_counts(stream, f"{work}/result", f"{work}/ck")
    assert rows_of(again.read()) == rows_of(expected)


def test_payment_usage_and_delivery_delay(spark, small_tables, landing, data_dir):
    folder, work = landing
    for part in range(3):
        _land(small_tables.order_payments, f"{folder}/p", 3, part)
        _land(small_tables.order_reviews, f"{folder}/r", 3, part)
    payments = running.read_table_stream(spark, f"{folder}/p", "order_payments", max_files_per_trigger=1)
    usage = running.run_payment_method_usage(payments, f"{work}/usage", f"{work}/ck-usage")
    assert rows_of(usage.read()) == rows_of(profile.payment_method_usage(small_tables))
    reviews = running.read_table_stream(spark, f"{folder}/r", "order_reviews", max_files_per_trigger=1)
    orders = read_table(spark, table_path(f"{data_dir}/sf0.001", "shop_orders"), "shop_orders")
    delay = running.run_delivery_delay_reviews(reviews, orders, f"{work}/delay", f"{work}/ck-delay")
    assert rows_of(delay.read()) == rows_of(value.delivery_delay_reviews(small_tables))


def test_monthly_new_customers_with_late_orders(spark, small_tables, landing):
    folder, work = landing
    orders = small_tables.shop_orders
    # Later purchases land first; earlier ones arrive afterwards and move accounts back.
    late = orders.filter(F.col("order_purchase_timestamp") >= "2018-01-01")
    early = orders.filter((F.col("order_purchase_timestamp") < "2018-01-01") | F.col("order_purchase_timestamp").isNull())
    late.coalesce(1).write.mode("append").parquet(folder)
    args = (small_tables.customers, f"{work}/state", f"{work}/result", f"{work}/ck")
    running.run_monthly_new_customers(running.read_table_stream(spark, folder, "shop_orders"), *args)
    early.coalesce(1).write.mode("append").parquet(folder)
    result = running.run_monthly_new_customers(running.read_table_stream(spark, folder, "shop_orders"), *args)
    assert rows_of(result.read()) == rows_of(retention.monthly_new_customers(small_tables))


@pytest.mark.parametrize("job", [jobs.stream_order_status_counts, jobs.stream_payment_method_usage, jobs.stream_delivery_delay_reviews, jobs.stream_monthly_new_customers, jobs.stream_rfm_metrics])
def test_table_may_be_a_folder_and_a_stream_resumes(spark, data_dir, tmp_path, job):
    source, folder = f"{data_dir}/sf0.001", str(tmp_path / "folders")
    for name in SCHEMAS:
        read_table(spark, table_path(source, name), name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    work = str(tmp_path / "work")
    expected = rows_of(job(spark, source))
    assert expected and rows_of(job(spark, folder, work)) == expected
    assert rows_of(job(spark, folder, work)) == expected

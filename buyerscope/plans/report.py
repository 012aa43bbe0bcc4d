"""Publish all twenty-three segmentation analyses as tables."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from buyerscope.operators import facts
from buyerscope.plans import categories, profile, retention, rfm, spend, value
from buyerscope.session import run_dir
from buyerscope.sources.tables import ShopTables, write_table

# The segmentation report: analysis name -> function of the table bundle,
# each run with its default parameters.
REPORT_ANALYSES: dict[str, Callable[[ShopTables], DataFrame]] = {
    "dataset_overview": profile.dataset_overview,
    "order_status_breakdown": profile.order_status_breakdown,
    "customers_by_state": profile.customers_by_state,
    "payment_method_usage": profile.payment_method_usage,
    "review_summary": profile.review_summary,
    "orders_per_customer": spend.orders_per_customer,
    "top_spenders": spend.top_spenders,
    "revenue_by_state": spend.revenue_by_state,
    "rfm_segments": rfm.rfm_segments,
    "rfm_segment_summary": rfm.rfm_segment_summary,
    "state_spend_bands": spend.state_spend_bands,
    "top_cities": spend.top_cities,
    "payment_method_segments": spend.payment_method_segments,
    "top_categories": categories.top_categories,
    "category_by_state": categories.category_by_state,
    "category_reviews": categories.category_reviews,
    "buyer_types": retention.buyer_types,
    "purchase_intervals": retention.purchase_intervals,
    "monthly_new_customers": retention.monthly_new_customers,
    "loyalty_tiers": value.loyalty_tiers,
    "churn_risk": value.churn_risk,
    "delivery_delay_reviews": value.delivery_delay_reviews,
    "revenue_concentration": value.revenue_concentration,
}

_RESULT_SCHEMA = T.StructType(
    [T.StructField("query_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


# What several analyses start from, each made from those before it.
SHARED_RESULTS: dict[str, Callable[[ShopTables], DataFrame]] = {
    "customer_orders": facts.customer_orders,
    "customer_payments": facts.customer_payments,
    "scored_people": rfm.scored_people,
}


def store_shared_results(t: ShopTables) -> ShopTables:
    """The tables with their shared results written once, so that no analysis joins or scores again."""
    folder = run_dir(t.spark, "report-shared")
    for name, make in SHARED_RESULTS.items():
        result = make(t)
        write_table(result, f"{folder}/{name}")
        t = replace(t, stored={**t.stored, name: t.spark.read.schema(result.schema).parquet(f"{folder}/{name}")})
    return t


def publish_segmentation_report(t: ShopTables, target: str, parallelism: int = 4) -> DataFrame:
    """Write every analysis to ``target/<name>`` and return (query_name, row_count).

    All analyses read the same ``ShopTables`` bundle, whose file listings are
    fixed when it is loaded, so they see one snapshot even if files are added
    meanwhile. Each result is written with ``overwrite``: a rerun replaces it.
    Row counts come from the written Parquet footers. Up to ``parallelism``
    analyses run at once as concurrent Spark jobs, so small result stages
    overlap instead of queueing.
    """
    spark = t.spark
    t = store_shared_results(t)

    def publish(name: str) -> tuple[str, int]:
        path = f"{target}/{name}"
        write_table(REPORT_ANALYSES[name](t), path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = list(pool.map(publish, REPORT_ANALYSES))
    # One row per analysis: 23 rows built on the driver.
    return spark.createDataFrame(counts, _RESULT_SCHEMA)

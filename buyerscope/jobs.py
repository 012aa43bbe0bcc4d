"""Runnable jobs: one function per analysis, taking a session and a source folder.

``source`` holds one Parquet file or folder per table (``customers.parquet``,
``shop_orders.parquet``, ...). Each job reads the tables with their declared
schemas, runs its analysis with default parameters and returns the result
DataFrame. Jobs that write tables or keep state take the folder for it as
``work``: a stream called again with the same folder resumes where it stopped.
Without one they write under a fresh folder in the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscope.plans import (
    addresses,
    campaigns,
    categories,
    customers,
    deliveries,
    orders,
    prediction,
    profile,
    quality,
    recommendations,
    report,
    retention,
    reviews,
    rfm,
    spend,
    value,
)
from buyerscope.session import run_dir
from buyerscope.sources.tables import load_tables, load_typed_table, read_table, table_path, write_table
from buyerscope.streaming import running


# ---------------------------------------------------------------- loading


def load_customers(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    return load_typed_table(spark, source, "customers", f"{work or run_dir(spark, 'load')}/customers")


def load_shop_orders(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    return load_typed_table(spark, source, "shop_orders", f"{work or run_dir(spark, 'load')}/shop_orders")


def load_order_items(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    return load_typed_table(spark, source, "order_items", f"{work or run_dir(spark, 'load')}/order_items")


def load_order_payments(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    return load_typed_table(spark, source, "order_payments", f"{work or run_dir(spark, 'load')}/order_payments")


def load_order_reviews(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    return load_typed_table(spark, source, "order_reviews", f"{work or run_dir(spark, 'load')}/order_reviews")


def load_products(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    return load_typed_table(spark, source, "products", f"{work or run_dir(spark, 'load')}/products")


# ---------------------------------------------------------------- data quality


def key_violations(spark: SparkSession, source: str) -> DataFrame:
    return quality.key_violations(load_tables(spark, source))


def orphan_orders(spark: SparkSession, source: str) -> DataFrame:
    return quality.orphan_orders(load_tables(spark, source))


def referential_gaps(spark: SparkSession, source: str) -> DataFrame:
    return quality.referential_gaps(load_tables(spark, source))


def quarantine_key_violations(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    return quality.quarantine_key_violations(load_tables(spark, source), work or run_dir(spark, "quarantine"))


# ---------------------------------------------------------------- profile


def dataset_overview(spark: SparkSession, source: str) -> DataFrame:
    return profile.dataset_overview(load_tables(spark, source))


def order_status_breakdown(spark: SparkSession, source: str) -> DataFrame:
    return profile.order_status_breakdown(load_tables(spark, source))


def customers_by_state(spark: SparkSession, source: str) -> DataFrame:
    return profile.customers_by_state(load_tables(spark, source))


def payment_method_usage(spark: SparkSession, source: str) -> DataFrame:
    return profile.payment_method_usage(load_tables(spark, source))


def review_summary(spark: SparkSession, source: str) -> DataFrame:
    return profile.review_summary(load_tables(spark, source))


def people_by_state_approx(spark: SparkSession, source: str) -> DataFrame:
    return customers.people_by_state_approx(load_tables(spark, source))


# ---------------------------------------------------------------- spend


def orders_per_customer(spark: SparkSession, source: str) -> DataFrame:
    return spend.orders_per_customer(load_tables(spark, source))


def top_spenders(spark: SparkSession, source: str) -> DataFrame:
    return spend.top_spenders(load_tables(spark, source))


def top_spenders_all(spark: SparkSession, source: str) -> DataFrame:
    return spend.top_spenders_all(load_tables(spark, source))


def revenue_by_state(spark: SparkSession, source: str) -> DataFrame:
    return spend.revenue_by_state(load_tables(spark, source))


def city_revenue_all(spark: SparkSession, source: str) -> DataFrame:
    return spend.city_revenue_all(load_tables(spark, source))


def city_revenue_normalized(spark: SparkSession, source: str) -> DataFrame:
    return spend.city_revenue_normalized(load_tables(spark, source))


def top_cities(spark: SparkSession, source: str) -> DataFrame:
    return spend.top_cities(load_tables(spark, source))


def state_spend_bands(spark: SparkSession, source: str) -> DataFrame:
    return spend.state_spend_bands(load_tables(spark, source))


def payment_method_segments(spark: SparkSession, source: str) -> DataFrame:
    return spend.payment_method_segments(load_tables(spark, source))


# ---------------------------------------------------------------- RFM


def rfm_metrics(spark: SparkSession, source: str) -> DataFrame:
    return rfm.rfm_metrics(load_tables(spark, source))


def rfm_segments(spark: SparkSession, source: str) -> DataFrame:
    return rfm.rfm_segments(load_tables(spark, source))


def rfm_segment_summary(spark: SparkSession, source: str) -> DataFrame:
    return rfm.rfm_segment_summary(load_tables(spark, source))


def segment_review_scores(spark: SparkSession, source: str) -> DataFrame:
    return rfm.segment_review_scores(load_tables(spark, source))


def segment_category_mix(spark: SparkSession, source: str) -> DataFrame:
    return rfm.segment_category_mix(load_tables(spark, source))


def rfm_cell_counts(spark: SparkSession, source: str) -> DataFrame:
    return rfm.rfm_cell_counts(load_tables(spark, source))


def rfm_scores_approx(spark: SparkSession, source: str) -> DataFrame:
    return rfm.rfm_scores_approx(load_tables(spark, source))


def rfm_segment_migration(spark: SparkSession, source: str) -> DataFrame:
    return rfm.rfm_segment_migration(load_tables(spark, source))


def rfm_clusters(spark: SparkSession, source: str) -> DataFrame:
    return customers.rfm_clusters(load_tables(spark, source))


def customer_profile(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_profile(load_tables(spark, source))


def order_value_quintiles(spark: SparkSession, source: str) -> DataFrame:
    return rfm.order_value_quintiles(load_tables(spark, source))


# ---------------------------------------------------------------- categories


def top_categories(spark: SparkSession, source: str) -> DataFrame:
    return categories.top_categories(load_tables(spark, source))


def category_revenue_all(spark: SparkSession, source: str) -> DataFrame:
    return categories.category_revenue_all(load_tables(spark, source))


def category_by_state(spark: SparkSession, source: str) -> DataFrame:
    return categories.category_by_state(load_tables(spark, source))


def category_reviews(spark: SparkSession, source: str) -> DataFrame:
    return categories.category_reviews(load_tables(spark, source))


def category_reviews_all(spark: SparkSession, source: str) -> DataFrame:
    return categories.category_reviews_all(load_tables(spark, source))


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    return categories.sales_cube(load_tables(spark, source))


def category_affinity(spark: SparkSession, source: str) -> DataFrame:
    return categories.category_affinity(load_tables(spark, source))


# ---------------------------------------------------------------- retention


def customer_order_history(spark: SparkSession, source: str) -> DataFrame:
    return retention.customer_order_history(load_tables(spark, source))


def buyer_types(spark: SparkSession, source: str) -> DataFrame:
    return retention.buyer_types(load_tables(spark, source))


def purchase_intervals(spark: SparkSession, source: str) -> DataFrame:
    return retention.purchase_intervals(load_tables(spark, source))


def purchase_intervals_all(spark: SparkSession, source: str) -> DataFrame:
    return retention.purchase_intervals_all(load_tables(spark, source))


def first_orders(spark: SparkSession, source: str) -> DataFrame:
    return retention.first_orders(load_tables(spark, source))


def monthly_new_customers(spark: SparkSession, source: str) -> DataFrame:
    return retention.monthly_new_customers(load_tables(spark, source))


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    return retention.cohort_retention(load_tables(spark, source))


# ---------------------------------------------------------------- value


def customer_lifetime_value(spark: SparkSession, source: str) -> DataFrame:
    return value.customer_lifetime_value(load_tables(spark, source))


def review_response_times(spark: SparkSession, source: str) -> DataFrame:
    return value.review_response_times(load_tables(spark, source))


def delivered_customer_orders(spark: SparkSession, source: str) -> DataFrame:
    return customers.delivered_customer_orders(load_tables(spark, source))


def delivered_payments(spark: SparkSession, source: str) -> DataFrame:
    return customers.delivered_payments(load_tables(spark, source))


def loyalty_tiers(spark: SparkSession, source: str) -> DataFrame:
    return value.loyalty_tiers(load_tables(spark, source))


def loyalty_tiers_all(spark: SparkSession, source: str) -> DataFrame:
    return value.loyalty_tiers_all(load_tables(spark, source))


def churn_risk(spark: SparkSession, source: str) -> DataFrame:
    return value.churn_risk(load_tables(spark, source))


def delivery_delay_reviews(spark: SparkSession, source: str) -> DataFrame:
    return value.delivery_delay_reviews(load_tables(spark, source))


def revenue_concentration(spark: SparkSession, source: str) -> DataFrame:
    return value.revenue_concentration(load_tables(spark, source))


def revenue_concentration_all(spark: SparkSession, source: str) -> DataFrame:
    return value.revenue_concentration_all(load_tables(spark, source))


# ---------------------------------------------------------------- orders, sellers and deliveries


def _stored(spark: SparkSession, result: DataFrame, path: str) -> DataFrame:
    write_table(result, path)
    return spark.read.schema(result.schema).parquet(path)


def order_mart(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    return _stored(spark, orders.order_mart(load_tables(spark, source)), f"{work or run_dir(spark, 'orders')}/order_mart")


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    return orders.payment_reconciliation(load_tables(spark, source))


def seller_scorecard(spark: SparkSession, source: str) -> DataFrame:
    return orders.seller_scorecard(load_tables(spark, source))


def delivery_stages(spark: SparkSession, source: str) -> DataFrame:
    return deliveries.delivery_stages(load_tables(spark, source))


def delivery_promises(spark: SparkSession, source: str) -> DataFrame:
    return deliveries.delivery_promises(load_tables(spark, source))


def review_words(spark: SparkSession, source: str) -> DataFrame:
    return reviews.review_words(load_tables(spark, source))


# ---------------------------------------------------------------- people over time


def address_history(spark: SparkSession, source: str) -> DataFrame:
    return addresses.address_history(load_tables(spark, source))


def repeat_purchase_curves(spark: SparkSession, source: str) -> DataFrame:
    return retention.repeat_purchase_curves(load_tables(spark, source))


def revenue_movements(spark: SparkSession, source: str) -> DataFrame:
    return spend.revenue_movements(load_tables(spark, source))


def repeat_purchase_scores(spark: SparkSession, source: str) -> DataFrame:
    return prediction.repeat_purchase_scores(load_tables(spark, source))


def product_recommendations(spark: SparkSession, source: str) -> DataFrame:
    return recommendations.product_recommendations(load_tables(spark, source))


def campaign_groups(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    return _stored(spark, campaigns.campaign_groups(load_tables(spark, source)), f"{work or run_dir(spark, 'campaign')}/groups")


# ---------------------------------------------------------------- publishing


def publish_segmentation_report(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    return report.publish_segmentation_report(load_tables(spark, source), work or run_dir(spark, "report"))


# ---------------------------------------------------------------- streaming
#
# Each stream job reads one table in ``source``, a file or a folder of files, as a
# stream, runs until every available file is processed and returns the running
# result table. Progress, state and results live in the work folder.


def _stream(spark: SparkSession, source: str, name: str):
    # A stream's path may be a single file only as a pattern; this one matches just the table.
    return running.read_table_stream(spark, f"{source}/{name}.parque[t]", name)


def stream_order_status_counts(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    work = work or run_dir(spark, "stream-order-status")
    orders = _stream(spark, source, "shop_orders")
    return running.run_order_status_counts(orders, f"{work}/result", f"{work}/checkpoint").read()


def stream_payment_method_usage(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    work = work or run_dir(spark, "stream-payment-usage")
    payments = _stream(spark, source, "order_payments")
    return running.run_payment_method_usage(payments, f"{work}/result", f"{work}/checkpoint").read()


def stream_delivery_delay_reviews(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    work = work or run_dir(spark, "stream-delivery-delay")
    reviews = _stream(spark, source, "order_reviews")
    orders = read_table(spark, table_path(source, "shop_orders"), "shop_orders")
    return running.run_delivery_delay_reviews(reviews, orders, f"{work}/result", f"{work}/checkpoint").read()


def stream_monthly_new_customers(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    work = work or run_dir(spark, "stream-monthly-new")
    orders = _stream(spark, source, "shop_orders")
    customers_table = read_table(spark, table_path(source, "customers"), "customers")
    result = running.run_monthly_new_customers(
        orders, customers_table, f"{work}/state", f"{work}/result", f"{work}/checkpoint"
    )
    return result.read_or_empty()


def stream_rfm_metrics(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    work = work or run_dir(spark, "stream-rfm")
    payments = _stream(spark, source, "order_payments")
    result = running.run_rfm_metrics(
        payments, load_tables(spark, source), f"{work}/state", f"{work}/result", f"{work}/checkpoint"
    )
    return result.read_or_empty()

"""Shared fact tables that the analyses build on.

All joins are inner equi-joins on exact key values, so unmatched rows drop out
and repeated rows multiply, exactly as the analyses define them. Filters are
written before the joins so they reach the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscope.sources.tables import ShopTables

DELIVERED = "delivered"

CUSTOMER_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

PAYMENT_COLUMNS = (
    "order_id",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "order_purchase_timestamp",
)


def orders_with_status(t: ShopTables, status: str | None = DELIVERED) -> DataFrame:
    """Orders whose status equals ``status`` exactly; all orders when None."""
    orders = t.shop_orders
    return orders if status is None else orders.filter(F.col("order_status") == F.lit(status))


def customer_orders(t: ShopTables, status: str | None = DELIVERED) -> DataFrame:
    """One row per pair of a qualifying order and a customers row of its account."""
    if status == DELIVERED and "customer_orders" in t.stored:
        return t.stored["customer_orders"]
    orders = orders_with_status(t, status).select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    accounts = t.customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    return orders.join(accounts, "customer_id").select(*CUSTOMER_ORDER_COLUMNS)


def customer_payments(t: ShopTables, status: str | None = DELIVERED) -> DataFrame:
    """One row per payment row of a qualifying order and customers row of its account."""
    if status == DELIVERED and "customer_payments" in t.stored:
        return t.stored["customer_payments"]
    orders = orders_with_status(t, status).select("order_id", "customer_id", "order_purchase_timestamp")
    accounts = t.customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    payments = t.order_payments.select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"
    )
    return payments.join(orders, "order_id").join(accounts, "customer_id").select(*PAYMENT_COLUMNS)


def distinct_rows(table: DataFrame, *long_texts: str) -> DataFrame:
    """Rows equal in every column, once. ``long_texts`` are compared, and returned, as digests,
    which keeps them out of the shuffle."""
    return table.select(*[F.sha2(c, 256).alias(c) if c in long_texts else c for c in table.columns]).distinct()


def distinct_reviews(t: ShopTables) -> DataFrame:
    return distinct_rows(t.order_reviews, "review_comment_title", "review_comment_message")


def account_people(t: ShopTables) -> DataFrame:
    """Each pair of an account and a non-NULL person listed for it, once."""
    return t.customers.where("customer_unique_id is not null").select("customer_id", "customer_unique_id").distinct()


def order_history(customer_orders_df: DataFrame, key: str = "customer_unique_id") -> DataFrame:
    """Per person: joined order rows and first and last purchase time."""
    ts = F.col("order_purchase_timestamp")
    return customer_orders_df.groupBy(key).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min(ts).alias("first_purchase"),
        F.max(ts).alias("last_purchase"),
    )


def spend_by(paid: DataFrame, *keys: str) -> DataFrame:
    """People, orders, exact payment total and payment rows for any grouping keys.

    ``num_customers`` counts distinct non-NULL people, so it does not add up
    across groups: a person can be in several states, cities or payment types.
    """
    return paid.groupBy(*keys).agg(
        F.count_distinct("customer_unique_id").alias("num_customers"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("payment_value").alias("revenue"),
        F.count(F.lit(1)).alias("payment_rows"),
    )


def days_between(end: Column, start: Column) -> Column:
    """Calendar days from ``start`` to ``end``; time of day is ignored."""
    return F.datediff(F.to_date(end), F.to_date(start))


def rfm_metrics(paid: DataFrame, as_of: str) -> DataFrame:
    """Raw recency, frequency and monetary value per person.

    recency_days counts calendar days from the latest purchase date to
    ``as_of`` (negative when later); frequency counts distinct orders; monetary
    is the exact decimal payment total.
    """
    return (
        paid.groupBy("customer_unique_id")
        .agg(
            F.max("order_purchase_timestamp").alias("last_purchase"),
            F.count_distinct("order_id").alias("frequency"),
            F.sum("payment_value").alias("monetary"),
        )
        .select(
            "customer_unique_id",
            "last_purchase",
            days_between(F.lit(as_of).cast("date"), F.col("last_purchase")).alias("recency_days"),
            "frequency",
            "monetary",
        )
    )

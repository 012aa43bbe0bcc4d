"""Dataset profile: size, order statuses, where people live, payment methods, reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.functions import numeric as N
from buyerscope.functions import sqltext as S
from buyerscope.operators.shares import with_share_of_total
from buyerscope.sources.tables import ShopTables


def dataset_overview(t: ShopTables) -> DataFrame:
    """One row: distinct people, order rows, order-line rows, first and last purchase.

    People are distinct non-NULL ``customer_unique_id`` values, not accounts.
    The time span covers every order whatever its status.
    """
    people = t.customers.agg(F.count_distinct("customer_unique_id").alias("unique_customers"))
    orders = t.shop_orders.agg(
        F.struct(
            F.count(F.lit(1)).alias("total_orders"),
            F.min("order_purchase_timestamp").alias("first_order"),
            F.max("order_purchase_timestamp").alias("last_order"),
        )
    ).scalar()
    items = t.order_items.agg(F.count(F.lit(1))).scalar()
    # Three one-row aggregates; the other two are scalar subqueries.
    return people.select(
        "unique_customers",
        orders["total_orders"].alias("total_orders"),
        items.alias("total_items"),
        orders["first_order"].alias("first_order"),
        orders["last_order"].alias("last_order"),
    )


DATASET_OVERVIEW_SQL = """
SELECT (SELECT count(DISTINCT customer_unique_id) FROM customers) AS unique_customers,
       (SELECT count(*) FROM shop_orders) AS total_orders,
       (SELECT count(*) FROM order_items) AS total_items,
       (SELECT min(order_purchase_timestamp) FROM shop_orders) AS first_order,
       (SELECT max(order_purchase_timestamp) FROM shop_orders) AS last_order
"""


def order_status_breakdown(t: ShopTables) -> DataFrame:
    """Order rows per status (exact values) and each status's percentage of all orders."""
    counts = t.shop_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    return (
        with_share_of_total(counts, "order_count", "pct")
        .orderBy(F.col("order_count").desc(), F.col("order_status").asc_nulls_first())
    )


ORDER_STATUS_BREAKDOWN_SQL = f"""
WITH g AS (SELECT order_status, count(*) AS order_count FROM shop_orders GROUP BY order_status)
SELECT order_status, order_count, {S.pct("order_count", "(SELECT sum(order_count) FROM g)")} AS pct
FROM g
"""


def customers_by_state(t: ShopTables, limit: int | None = 10) -> DataFrame:
    """States with the most distinct people among all accounts, with or without orders.

    States compare exactly as stored ('SP', 'sp' and NULL are separate). A
    person with accounts in two states counts in both.
    """
    out = (
        t.customers.groupBy("customer_state")
        .agg(F.count_distinct("customer_unique_id").alias("num_customers"))
        .orderBy(F.col("num_customers").desc(), F.col("customer_state").asc_nulls_first())
    )
    return out if limit is None else out.limit(limit)


CUSTOMERS_BY_STATE_SQL = """
SELECT customer_state, count(DISTINCT customer_unique_id) AS num_customers
FROM customers GROUP BY customer_state
ORDER BY num_customers DESC, customer_state ASC NULLS FIRST
LIMIT 10
"""


def payment_method_usage(t: ShopTables) -> DataFrame:
    """Use, mean and total of all payment rows per payment type, whatever the order."""
    return (
        t.order_payments.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("usage_count"), F.sum("payment_value").alias("_total"))
        .select(
            "payment_type",
            "usage_count",
            N.mean(F.col("_total"), F.col("usage_count"), 2).alias("avg_payment"),
            N.money(F.col("_total")).alias("total_revenue"),
        )
        .orderBy(F.col("usage_count").desc(), F.col("payment_type").asc_nulls_first())
    )


PAYMENT_METHOD_USAGE_SQL = f"""
SELECT payment_type, count(*) AS usage_count,
       {S.money_mean("sum(payment_value)", "count(*)")} AS avg_payment,
       {S.money("sum(payment_value)")} AS total_revenue
FROM order_payments GROUP BY payment_type
"""


def review_summary(t: ShopTables, positive: int = 4, negative: int = 2) -> DataFrame:
    """One row: mean score, review rows, and rows at or above ``positive`` /
    at or below ``negative``. On an empty table the counts of positive and
    negative reviews are NULL, like the sums they are."""
    score = F.col("review_score")
    return t.order_reviews.agg(
        N.exact_mean_of(score, 2).alias("avg_review_score"),
        F.count(F.lit(1)).alias("total_reviews"),
        F.sum(F.when(score >= positive, 1).otherwise(0)).cast("bigint").alias("positive_reviews"),
        F.sum(F.when(score <= negative, 1).otherwise(0)).cast("bigint").alias("negative_reviews"),
    )


REVIEW_SUMMARY_SQL = f"""
SELECT {S.int_mean("sum(review_score)", "count(review_score)", 2)} AS avg_review_score,
       count(*) AS total_reviews,
       CAST(sum(CASE WHEN review_score >= 4 THEN 1 ELSE 0 END) AS BIGINT) AS positive_reviews,
       CAST(sum(CASE WHEN review_score <= 2 THEN 1 ELSE 0 END) AS BIGINT) AS negative_reviews
FROM order_reviews
"""

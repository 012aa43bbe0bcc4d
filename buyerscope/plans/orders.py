"""Order-level reports: one wide row per order, payment reconciliation, sellers.

Child tables are totalled apart before they meet, so an order with several lines,
payments and reviews never multiplies any of them. Rows that were delivered twice
(equal in every column) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscope.functions import numeric as N
from buyerscope.functions import sqltext as S
from buyerscope.functions.labels import label_by_rules
from buyerscope.operators.facts import days_between, distinct_reviews, distinct_rows
from buyerscope.sources.tables import ShopTables

_MONEY = "decimal(20,2)"


def _or_zero(column: str, kind: str = "bigint") -> Column:
    return F.coalesce(F.col(column), F.lit(0)).cast(kind).alias(column)


def order_mart(t: ShopTables) -> DataFrame:
    """One row per order of any status, with its person and separate totals of items, payments and reviews.

    An account listed with several people or states takes the smallest of each.
    delay_days counts calendar days from the promised to the actual delivery.
    """
    people = t.customers.groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("customer_unique_id"), F.min("customer_state").alias("customer_state")
    )
    items = distinct_rows(t.order_items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("items_value"), F.sum("freight_value").alias("freight_value")
    )
    payments = distinct_rows(t.order_payments).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("paid_value")
    )
    reviews = distinct_reviews(t).groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_review"))
    joined = t.shop_orders.join(people, "customer_id", "left")
    for totals in (items, payments, reviews):
        joined = joined.join(totals, "order_id", "left")
    return joined.select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "order_status",
        "order_purchase_timestamp",
        _or_zero("items"),
        _or_zero("items_value", _MONEY),
        _or_zero("freight_value", _MONEY),
        _or_zero("payments"),
        _or_zero("paid_value", _MONEY),
        _or_zero("reviews"),
        "avg_review",
        days_between(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias("delay_days"),
    )


ORDER_MART_SQL = """
WITH p AS (SELECT customer_id, min(customer_unique_id) AS customer_unique_id, min(customer_state) AS customer_state
           FROM customers GROUP BY customer_id),
i AS (SELECT order_id, count(*) AS items, sum(price) AS items_value, sum(freight_value) AS freight_value
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
y AS (SELECT order_id, count(*) AS payments, sum(payment_value) AS paid_value
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
r AS (SELECT order_id, count(*) AS reviews, avg(review_score) AS avg_review
      FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id)
SELECT o.order_id, o.customer_id, p.customer_unique_id, p.customer_state, o.order_status, o.order_purchase_timestamp,
       coalesce(i.items, 0) AS items, CAST(coalesce(i.items_value, 0) AS DECIMAL(20,2)) AS items_value,
       CAST(coalesce(i.freight_value, 0) AS DECIMAL(20,2)) AS freight_value,
       coalesce(y.payments, 0) AS payments, CAST(coalesce(y.paid_value, 0) AS DECIMAL(20,2)) AS paid_value,
       coalesce(r.reviews, 0) AS reviews, r.avg_review,
       CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delay_days
FROM shop_orders o
LEFT JOIN p ON p.customer_id = o.customer_id
LEFT JOIN i ON i.order_id = o.order_id
LEFT JOIN y ON y.order_id = o.order_id
LEFT JOIN r ON r.order_id = o.order_id
"""


def payment_reconciliation(t: ShopTables) -> DataFrame:
    """Orders whose payments differ from items plus freight, or that have only one of the two.

    Orders missing from the order table are included, with a NULL status. Interest on
    instalments shows as overpaid.
    """
    charged = distinct_rows(t.order_items).groupBy("order_id").agg((F.sum("price") + F.sum("freight_value")).cast(_MONEY).alias("charged"))
    paid = distinct_rows(t.order_payments).groupBy("order_id").agg(F.sum("payment_value").cast(_MONEY).alias("paid"))
    difference = (F.coalesce("paid", F.lit(0)) - F.coalesce("charged", F.lit(0))).cast(_MONEY)
    finding = label_by_rules(
        [
            (F.col("charged").isNull(), "no_items"),
            (F.col("paid").isNull(), "no_payment"),
            (F.col("difference") > 0, "overpaid"),
            (F.col("difference") < 0, "underpaid"),
        ],
        None,
    )
    found = charged.join(paid, "order_id", "full").withColumn("difference", difference).withColumn("finding", finding)
    statuses = t.shop_orders.select("order_id", "order_status")
    return found.where("finding is not null").join(statuses, "order_id", "left").select("order_id", "order_status", "charged", "paid", "difference", "finding")


PAYMENT_RECONCILIATION_SQL = """
WITH c AS (SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(20,2)) AS charged
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
p AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS paid
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
both_sides AS (
    SELECT coalesce(c.order_id, p.order_id) AS order_id, charged, paid,
           CAST(coalesce(paid, 0) - coalesce(charged, 0) AS DECIMAL(20,2)) AS difference
    FROM c FULL JOIN p ON p.order_id = c.order_id
)
SELECT b.order_id, o.order_status, charged, paid, difference,
       CASE WHEN charged IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payment'
            WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM both_sides b LEFT JOIN shop_orders o ON o.order_id = b.order_id
WHERE charged IS NULL OR paid IS NULL OR difference <> 0
"""


def seller_scorecard(t: ShopTables) -> DataFrame:
    """Orders, lines, revenue, late hand-overs and review scores per seller, orders of any status.

    Lines are totalled per seller and order first. A review of the order then counts once
    for each of its sellers, whatever the number of lines.
    """
    carried = t.shop_orders.select("order_id", "order_delivered_carrier_date")
    handed = F.col("order_delivered_carrier_date")
    per_order = (
        distinct_rows(t.order_items)
        .join(carried, "order_id", "left")
        .groupBy("order_id", "seller_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("price").alias("revenue"),
            F.count(handed).alias("handed"),
            F.count_if(handed > F.col("shipping_limit_date")).alias("late"),
        )
    )
    reviews = distinct_reviews(t).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("review_score").alias("scores"), F.sum("review_score").alias("score")
    )
    totals = per_order.join(reviews, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.sum(c).alias(c) for c in ("lines", "revenue", "handed", "late", "scores", "score")],
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
    )
    return totals.select(
        "seller_id",
        "orders",
        "lines",
        F.col("revenue").cast(_MONEY).alias("revenue"),
        N.percent(F.col("late"), F.col("handed")).alias("late_pct"),
        "reviews",
        N.mean(F.col("score"), F.col("scores"), 2).alias("avg_review"),
    )


SELLER_SCORECARD_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM order_items),
lines AS (
    SELECT l.seller_id, count(DISTINCT l.order_id) AS orders, count(*) AS lines, CAST(sum(l.price) AS DECIMAL(20,2)) AS revenue,
           count(o.order_delivered_carrier_date) AS handed,
           count(*) FILTER (o.order_delivered_carrier_date > l.shipping_limit_date) AS late
    FROM l LEFT JOIN shop_orders o ON o.order_id = l.order_id GROUP BY l.seller_id
),
scores AS (
    SELECT s.seller_id, count(*) AS reviews, count(r.review_score) AS n, sum(r.review_score) AS score
    FROM (SELECT DISTINCT seller_id, order_id FROM l) s JOIN (SELECT DISTINCT * FROM order_reviews) r ON r.order_id = s.order_id
    GROUP BY s.seller_id
)
SELECT lines.seller_id, orders, lines, revenue, {S.pct("late", "handed")} AS late_pct,
       coalesce(reviews, 0) AS reviews, {S.int_mean("score", "n", 2)} AS avg_review
FROM lines LEFT JOIN scores ON scores.seller_id = lines.seller_id
"""

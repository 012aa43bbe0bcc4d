"""Customer value, churn risk, delivery delays and revenue concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.functions import numeric as N
from buyerscope.functions import sqltext as S
from buyerscope.functions.labels import delivery_status, loyalty_tier, revenue_band
from buyerscope.operators.facts import customer_payments, days_between, orders_with_status
from buyerscope.operators.ordered import descending_running_share
from buyerscope.operators.ranking import first_rows
from buyerscope.sources.tables import ShopTables


def _account_spend(t: ShopTables) -> DataFrame:
    """Per account: distinct delivered orders and exact payment total.

    Aggregating before joining customers keeps the join at one row per account.
    """
    orders = orders_with_status(t).select("order_id", "customer_id")
    return (
        t.order_payments.select("order_id", "payment_value")
        .join(orders, "order_id")
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("total_orders"), F.sum("payment_value").alias("_total"))
    )


def loyalty_tiers_all(t: ShopTables) -> DataFrame:
    """Loyalty tier of every account with paid delivered orders, by its own lifetime spend.

    Tiers are per account: a person with several accounts appears on several
    rows, and a repeated customers row repeats the output row.
    """
    accounts = t.customers.select("customer_id", "customer_unique_id", "customer_state")
    spend = N.money(F.col("_total"))
    return (
        _account_spend(t)
        .join(accounts, "customer_id")
        .select(
            "customer_id",
            "customer_unique_id",
            "customer_state",
            "total_orders",
            spend.alias("total_spend"),
            loyalty_tier(spend).alias("loyalty_tier"),
        )
        .orderBy(F.col("total_spend").desc(), F.col("customer_id").asc_nulls_first())
    )


def loyalty_tiers(t: ShopTables, limit: int | None = 30) -> DataFrame:
    """The accounts with the highest delivered-order spend, with person, state and tier."""
    out = loyalty_tiers_all(t)
    if limit is not None:
        out = out.limit(limit)
    return out.select("customer_unique_id", "customer_state", "total_orders", "total_spend", "loyalty_tier")


_LOYALTY_BODY = f"""
WITH spend AS (
    SELECT o.customer_id, count(DISTINCT o.order_id) AS total_orders, sum(p.payment_value) AS total
    FROM order_payments p JOIN shop_orders o ON o.order_id = p.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY o.customer_id
)
SELECT c.customer_id, c.customer_unique_id, c.customer_state, s.total_orders,
       {S.money("s.total")} AS total_spend,
       CASE WHEN s.total >= 1000 THEN 'Platinum' WHEN s.total >= 500 THEN 'Gold'
            WHEN s.total >= 200 THEN 'Silver' ELSE 'Bronze' END AS loyalty_tier
FROM spend s JOIN customers c ON c.customer_id = s.customer_id
"""
LOYALTY_TIERS_ALL_SQL = _LOYALTY_BODY
LOYALTY_TIERS_SQL = f"""
SELECT customer_unique_id, customer_state, total_orders, total_spend, loyalty_tier
FROM ({_LOYALTY_BODY}) x
ORDER BY total_spend DESC, customer_id ASC NULLS FIRST
LIMIT 30
"""


def churn_risk(t: ShopTables, min_spend: float = 500, max_review: float = 2.5) -> DataFrame:
    """People with high delivered-order spend and a low mean review score.

    Payments and reviews of an order are joined to each other, so an order's
    spend repeats once per review and its scores once per payment; orders
    without reviews or payments drop out. avg_review is not rounded.
    """
    reviews = t.order_reviews.select("order_id", "review_score")
    rows = customer_payments(t).select("order_id", "customer_unique_id", "payment_value").join(reviews, "order_id")
    grouped = rows.groupBy("customer_unique_id").agg(
        F.sum("payment_value").alias("_total"),
        F.avg("review_score").alias("avg_review"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    return (
        grouped.filter((F.col("_total") >= F.lit(min_spend)) & (F.col("avg_review") <= F.lit(max_review)))
        .select("customer_unique_id", N.money(F.col("_total")).alias("total_spend"), "avg_review", "total_orders")
        .orderBy(F.col("total_spend").desc(), F.col("customer_unique_id").asc_nulls_first())
    )


CHURN_RISK_SQL = f"""
WITH {S.PAID_ROWS_CTE}
SELECT p.customer_unique_id, {S.money("sum(p.payment_value)")} AS total_spend,
       avg(r.review_score) AS avg_review, count(DISTINCT p.order_id) AS total_orders
FROM paid p JOIN order_reviews r ON r.order_id = p.order_id
GROUP BY p.customer_unique_id
HAVING sum(p.payment_value) >= 500 AND avg(r.review_score) <= 2.5
"""


def delivery_delay_reviews(t: ShopTables) -> DataFrame:
    """Review rows and mean score by how late orders arrived against the promised date.

    Delay is in calendar days from the estimated to the delivered date. A NULL
    estimate lands in 'Very Late (7+ days)'; exactly 7 days is 'Late (4–7 days)'.
    """
    orders = t.shop_orders.filter(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id",
        delivery_status(
            days_between(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
        ).alias("delivery_status"),
    )
    return (
        orders.join(t.order_reviews.select("order_id", "review_score"), "order_id")
        .groupBy("delivery_status")
        .agg(F.count(F.lit(1)).alias("orders"), N.exact_mean_of("review_score", 2).alias("avg_review_score"))
        .orderBy(F.col("avg_review_score").desc(), "delivery_status")
    )


DELIVERY_DELAY_REVIEWS_SQL = f"""
WITH d AS (
    SELECT o.order_id,
           date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS delay
    FROM shop_orders o WHERE o.order_delivered_customer_date IS NOT NULL
)
SELECT CASE WHEN delay <= 0 THEN 'On Time / Early' WHEN delay <= 3 THEN 'Slightly Late (1–3 days)'
            WHEN delay <= 7 THEN 'Late (4–7 days)' ELSE 'Very Late (7+ days)' END AS delivery_status,
       count(*) AS orders,
       {S.int_mean("sum(r.review_score)", "count(r.review_score)", 2)} AS avg_review_score
FROM d JOIN order_reviews r ON r.order_id = d.order_id
GROUP BY 1
"""


def revenue_concentration(t: ShopTables, limit: int | None = 50) -> DataFrame:
    """Biggest spenders with the running share of all delivered-order revenue and a band.

    cumulative_pct is 100 x (spend of everyone spending at least as much) /
    all spend, so equal spenders share one value and "Top 20%" means of
    revenue, not of people. The total is taken before the limit.
    """
    spend = customer_payments(t).groupBy("customer_unique_id").agg(
        F.round(F.sum("payment_value"), 2).alias("_spend")
    )
    ranked = descending_running_share(spend, "_spend", "_running", "_all")
    pct = N.percent(F.col("_running"), F.col("_all"), 2)
    out = ranked.select(
        "customer_unique_id",
        F.col("_spend").cast("double").alias("total_spend"),
        pct.alias("cumulative_pct"),
        revenue_band(pct).alias("revenue_band"),
    )
    return first_rows(out, limit, F.col("total_spend").desc(), F.col("customer_unique_id").asc_nulls_first())


def revenue_concentration_all(t: ShopTables) -> DataFrame:
    """Running revenue share and band for every paying person."""
    return revenue_concentration(t, limit=None)


_CONCENTRATION_BODY = f"""
WITH {S.PAID_ROWS_CTE},
s AS (SELECT customer_unique_id, {S.cents("sum(payment_value)")} AS c FROM paid GROUP BY customer_unique_id),
r AS (
    SELECT customer_unique_id, c,
           sum(c) OVER (ORDER BY c DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(c) OVER () AS total
    FROM s
),
p AS (SELECT customer_unique_id, c, {S.half_up_div("100 * running", "total", 2)} AS cumulative_pct FROM r)
SELECT customer_unique_id, c / 100.0 AS total_spend, cumulative_pct,
       CASE WHEN cumulative_pct <= 20 THEN 'Top 20% – High Value' WHEN cumulative_pct <= 50 THEN 'Mid Tier'
            ELSE 'Long Tail' END AS revenue_band
FROM p
"""
REVENUE_CONCENTRATION_ALL_SQL = _CONCENTRATION_BODY
REVENUE_CONCENTRATION_SQL = _CONCENTRATION_BODY + """
ORDER BY total_spend DESC, customer_unique_id ASC NULLS FIRST
LIMIT 50
"""


def customer_lifetime_value(t: ShopTables) -> DataFrame:
    """Per person: delivered-order spend to date, active span and spend per active month.

    total_orders counts distinct orders, active_months the distinct calendar
    months with a paid delivered order, lifetime_days the calendar days from
    the first to the last purchase. avg_order_value and avg_monthly_spend are
    exact decimal quotients rounded to cents. People with no id are left out.
    Largest spend first, ties by person.
    """
    paid = customer_payments(t).filter(F.col("customer_unique_id").isNotNull())
    ts = F.col("order_purchase_timestamp")
    per_person = paid.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("_orders"),
        F.count_distinct(F.date_format(ts, "yyyy-MM")).alias("_months"),
        F.sum("payment_value").alias("_spend"),
        F.min(ts).alias("first_purchase"),
        F.max(ts).alias("last_purchase"),
    )
    return per_person.select(
        "customer_unique_id",
        F.col("_orders").cast("bigint").alias("total_orders"),
        N.money(F.col("_spend")).alias("total_spend"),
        N.mean(F.col("_spend"), F.col("_orders"), 2).alias("avg_order_value"),
        "first_purchase",
        "last_purchase",
        days_between(F.col("last_purchase"), F.col("first_purchase")).cast("bigint").alias("lifetime_days"),
        F.col("_months").cast("bigint").alias("active_months"),
        N.mean(F.col("_spend"), F.col("_months"), 2).alias("avg_monthly_spend"),
    ).orderBy(F.col("total_spend").desc(), "customer_unique_id")


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {S.PAID_ROWS_CTE},
g AS (
    SELECT customer_unique_id, count(DISTINCT order_id) AS n_orders,
           count(DISTINCT strftime(order_purchase_timestamp, '%Y-%m')) AS n_months,
           sum(payment_value) AS spend,
           min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
    FROM paid WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
)
SELECT customer_unique_id, CAST(n_orders AS BIGINT) AS total_orders, {S.money("spend")} AS total_spend,
       {S.money_mean("spend", "n_orders")} AS avg_order_value,
       first_purchase, last_purchase,
       CAST(date_diff('day', CAST(first_purchase AS DATE), CAST(last_purchase AS DATE)) AS BIGINT) AS lifetime_days,
       CAST(n_months AS BIGINT) AS active_months,
       {S.money_mean("spend", "n_months")} AS avg_monthly_spend
FROM g
"""


def review_response_times(t: ShopTables) -> DataFrame:
    """Days from review creation to its answer, per score and delivery band.

    Covers answered reviews of orders with a delivery date; the band is the
    one of the delivery-delay report. Days are calendar days; the mean is
    exact and rounded to two places. Low scores on late orders with slow
    answers are the follow-up list for the service team.
    """
    orders = t.shop_orders.filter(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id",
        delivery_status(
            days_between(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
        ).alias("delivery_status"),
    )
    reviews = t.order_reviews.filter(
        F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    ).select(
        "order_id",
        "review_score",
        days_between(F.col("review_answer_timestamp"), F.col("review_creation_date")).alias("_days"),
    )
    return (
        reviews.join(orders, "order_id")
        .groupBy("review_score", "delivery_status")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            N.exact_mean_of("_days", 2).alias("avg_response_days"),
            F.max("_days").cast("bigint").alias("max_response_days"),
        )
        .orderBy(F.col("review_score").asc_nulls_first(), "delivery_status")
    )


REVIEW_RESPONSE_TIMES_SQL = f"""
WITH d AS (
    SELECT o.order_id,
           date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS delay
    FROM shop_orders o WHERE o.order_delivered_customer_date IS NOT NULL
),
r AS (
    SELECT order_id, review_score,
           date_diff('day', CAST(review_creation_date AS DATE), CAST(review_answer_timestamp AS DATE)) AS days
    FROM order_reviews WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL
)
SELECT r.review_score,
       CASE WHEN delay <= 0 THEN 'On Time / Early' WHEN delay <= 3 THEN 'Slightly Late (1–3 days)'
            WHEN delay <= 7 THEN 'Late (4–7 days)' ELSE 'Very Late (7+ days)' END AS delivery_status,
       count(*) AS reviews,
       {S.int_mean("sum(r.days)", "count(r.days)", 2)} AS avg_response_days,
       CAST(max(r.days) AS BIGINT) AS max_response_days
FROM r JOIN d ON d.order_id = r.order_id
GROUP BY 1, 2
"""

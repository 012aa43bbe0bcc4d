"""Loyalty and retention: buyer types, purchase intervals, first orders, acquisition by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.functions import numeric as N
from buyerscope.functions import sqltext as S
from buyerscope.functions.labels import buyer_type, delivery_status
from buyerscope.operators.events import first_events
from buyerscope.operators.facts import account_people, customer_orders, days_between, order_history, orders_with_status
from buyerscope.operators.shares import with_share_of_total
from buyerscope.operators.ranking import first_rows
from buyerscope.sources.tables import ShopTables


def customer_order_history(t: ShopTables) -> DataFrame:
    """Delivered-order rows and first and last purchase time per person (unpaid orders count)."""
    return order_history(customer_orders(t)).select(
        "customer_unique_id", "order_count", "first_purchase", "last_purchase"
    )


CUSTOMER_ORDER_HISTORY_SQL = f"""
WITH {S.CUSTOMER_ORDERS_CTE}
SELECT customer_unique_id, count(*) AS order_count,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM co GROUP BY customer_unique_id
"""


def buyer_types(t: ShopTables) -> DataFrame:
    """People split into one-time, occasional (2-3) and frequent (4+) buyers, with shares."""
    typed = order_history(customer_orders(t)).select(buyer_type(F.col("order_count")).alias("buyer_type"))
    counts = typed.groupBy("buyer_type").agg(F.count(F.lit(1)).alias("num_customers"))
    return with_share_of_total(counts, "num_customers", "pct_of_customers").orderBy(
        F.col("num_customers").desc(), "buyer_type"
    )


BUYER_TYPES_SQL = f"""
WITH {S.CUSTOMER_ORDERS_CTE},
per_person AS (SELECT customer_unique_id, count(*) AS n FROM co GROUP BY customer_unique_id),
typed AS (
    SELECT CASE WHEN n = 1 THEN 'One-Time Buyer' WHEN n BETWEEN 2 AND 3 THEN 'Occasional Buyer'
                ELSE 'Frequent Buyer (4+)' END AS buyer_type
    FROM per_person
),
g AS (SELECT buyer_type, count(*) AS num_customers FROM typed GROUP BY buyer_type)
SELECT buyer_type, num_customers, {S.pct("num_customers", "(SELECT sum(num_customers) FROM g)")} AS pct_of_customers
FROM g
"""


def purchase_intervals(t: ShopTables, limit: int | None = 20) -> DataFrame:
    """Repeat buyers by mean gap in days between delivered orders, shortest first.

    days_active counts calendar days between the first and last purchase
    dates; the mean gap divides it by (orders - 1). NULL gaps sort first,
    ties by person ascending.
    """
    hist = order_history(customer_orders(t)).filter(F.col("order_count") > 1)
    days_active = days_between(F.col("last_purchase"), F.col("first_purchase"))
    out = hist.select(
        "customer_unique_id",
        F.col("order_count").alias("total_orders"),
        "first_purchase",
        "last_purchase",
        days_active.alias("days_active"),
        N.ratio(days_active, F.col("order_count") - 1, 1).alias("avg_days_between_orders"),
    )
    return first_rows(out, limit, F.col("avg_days_between_orders").asc_nulls_first(), F.col("customer_unique_id").asc_nulls_first())


def purchase_intervals_all(t: ShopTables) -> DataFrame:
    """Order count, first and last purchase and mean gap for every repeat buyer."""
    return purchase_intervals(t, limit=None)


_INTERVALS_BODY = f"""
WITH {S.CUSTOMER_ORDERS_CTE},
h AS (
    SELECT customer_unique_id, count(*) AS total_orders,
           min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
    FROM co GROUP BY customer_unique_id HAVING count(*) > 1
)
SELECT customer_unique_id, total_orders, first_purchase, last_purchase,
       CAST(date_diff('day', CAST(first_purchase AS DATE), CAST(last_purchase AS DATE)) AS INTEGER) AS days_active,
       {S.half_up_div("date_diff('day', CAST(first_purchase AS DATE), CAST(last_purchase AS DATE))", "total_orders - 1", 1)}
           AS avg_days_between_orders
FROM h
"""
PURCHASE_INTERVALS_ALL_SQL = _INTERVALS_BODY
PURCHASE_INTERVALS_SQL = _INTERVALS_BODY + """
ORDER BY avg_days_between_orders ASC NULLS FIRST, customer_unique_id ASC NULLS FIRST
LIMIT 20
"""


def _first_order_times(t: ShopTables) -> DataFrame:
    orders = t.shop_orders.filter(F.col("customer_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    return orders.groupBy("customer_id").agg(F.min("order_purchase_timestamp").alias("first_time"))


def first_orders(t: ShopTables) -> DataFrame:
    """Each account's orders (any status) placed at its earliest purchase time, ties kept."""
    orders = t.shop_orders.select("customer_id", "order_id", "order_purchase_timestamp")
    return first_events(orders, "customer_id", "order_purchase_timestamp")


FIRST_ORDERS_SQL = """
SELECT o.customer_id, o.order_id, o.order_purchase_timestamp
FROM shop_orders o
WHERE o.customer_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
  AND o.order_purchase_timestamp = (SELECT min(o2.order_purchase_timestamp) FROM shop_orders o2
                                    WHERE o2.customer_id = o.customer_id)
"""


def monthly_new_customers(t: ShopTables) -> DataFrame:
    """Distinct people per month ('yyyy-MM') among each account's first orders.

    All first orders of an account share its first time, so the month comes
    straight from the per-account minimum and orders are scanned once. The
    grain is the account: a person whose accounts start in several months
    counts in each.
    """
    firsts = _first_order_times(t)
    accounts = t.customers.select("customer_id", "customer_unique_id")
    return (
        firsts.join(accounts, "customer_id")
        .groupBy(F.date_format("first_time", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("customer_unique_id").alias("new_customers"))
        .orderBy("month")
    )


MONTHLY_NEW_CUSTOMERS_SQL = f"""
WITH firsts AS ({FIRST_ORDERS_SQL})
SELECT strftime(f.order_purchase_timestamp, '%Y-%m') AS month, count(DISTINCT c.customer_unique_id) AS new_customers
FROM firsts f JOIN customers c ON c.customer_id = f.customer_id
GROUP BY 1
"""


def _month_index(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def cohort_retention(t: ShopTables) -> DataFrame:
    """Share of each acquisition cohort that buys again in each later month.

    A person's cohort is the calendar month of their first delivered order;
    months_since_first counts calendar months from it (0 is the cohort month
    itself, always 100%). Each row is a cohort and an offset in which at
    least one of its people placed a delivered order; offsets with no buyer
    are absent. People with no id and orders with no purchase time are left
    out.

    Each person's months are gathered as a set in one shuffle keyed by
    person, combined map-side, so a person with very many orders costs at
    most one entry per calendar month; the set is bounded by the months the
    data spans.
    """
    ts = F.col("order_purchase_timestamp")
    months = (
        customer_orders(t)
        .filter(F.col("customer_unique_id").isNotNull() & ts.isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.collect_set(F.trunc(ts, "month")).alias("_months"))
    )
    with_cohort = months.select(F.array_min("_months").alias("_cohort"), F.explode("_months").alias("_month"))
    cells = with_cohort.groupBy(
        "_cohort", (_month_index(F.col("_month")) - _month_index(F.col("_cohort"))).alias("months_since_first")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    # One row per cohort and offset: a small table, so the per-cohort window is cheap.
    size = F.sum(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(Window.partitionBy("_cohort"))
    return (
        cells.select(
            F.date_format("_cohort", "yyyy-MM").alias("cohort_month"),
            F.col("months_since_first").cast("int").alias("months_since_first"),
            size.cast("bigint").alias("cohort_customers"),
            F.col("active_customers").cast("bigint").alias("active_customers"),
            N.percent(F.col("active_customers"), size).alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since_first")
    )


COHORT_RETENTION_SQL = f"""
WITH {S.CUSTOMER_ORDERS_CTE},
pm AS (
    SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_timestamp) AS m
    FROM co WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
firsts AS (SELECT customer_unique_id, min(m) AS c FROM pm GROUP BY customer_unique_id),
cells AS (
    SELECT f.c, (year(pm.m) - year(f.c)) * 12 + month(pm.m) - month(f.c) AS k, count(*) AS active
    FROM pm JOIN firsts f ON f.customer_unique_id = pm.customer_unique_id
    GROUP BY 1, 2
),
sizes AS (SELECT c, active AS size FROM cells WHERE k = 0)
SELECT strftime(cells.c, '%Y-%m') AS cohort_month, CAST(k AS INTEGER) AS months_since_first,
       CAST(size AS BIGINT) AS cohort_customers, CAST(active AS BIGINT) AS active_customers,
       {S.pct("active", "size")} AS retention_pct
FROM cells JOIN sizes ON sizes.c = cells.c
"""


def repeat_purchase_curves(t: ShopTables, end: str = "2018-10-17") -> DataFrame:
    """Share of buyers who have come back by each day after their first purchase.

    One curve for each delivery status of the first order (people without a delivery date
    are left out). People who haven't bought again by ``end`` are watched up to that day and
    count among the watched until then, so recent buyers don't lower the share (the
    Kaplan-Meier estimate).
    """
    until = F.lit(end).cast("date")
    orders = orders_with_status(t).where(F.to_date("order_purchase_timestamp") <= until)
    bought = orders.join(account_people(t), "customer_id").select(
        "customer_unique_id",
        F.struct("order_purchase_timestamp", "order_id").alias("purchase"),
        F.struct("order_delivered_customer_date", "order_estimated_delivery_date").alias("delivery"),
    )
    firsts = bought.groupBy("customer_unique_id").agg(F.min("purchase").alias("first"), F.min_by("delivery", "purchase").alias("delivery"))
    seconds = bought.join(firsts.select("customer_unique_id", "first"), "customer_unique_id").where("purchase > first").groupBy("customer_unique_id").agg(F.min("purchase").alias("second"))
    first_day = F.col("first.order_purchase_timestamp")
    delay = days_between(F.col("delivery.order_delivered_customer_date"), F.col("delivery.order_estimated_delivery_date"))
    days = (
        firsts.where("delivery.order_delivered_customer_date is not null")
        .join(seconds, "customer_unique_id", "left")
        .select(
            delivery_status(delay).alias("delivery_status"),
            days_between(F.coalesce("second.order_purchase_timestamp", until), first_day).alias("day"),
            F.col("second").isNotNull().alias("back"),
        )
        .groupBy("delivery_status", "day")
        .agg(F.count_if("back").alias("returned"), F.count(F.lit(1)).alias("gone"))
    )
    # A window holds one row for each day of the calendar at most.
    onwards = Window.partitionBy("delivery_status").orderBy(F.col("day").desc())
    so_far = Window.partitionBy("delivery_status").orderBy("day")
    watched = days.withColumn("watched", F.sum("gone").over(onwards)).where("returned > 0")
    stay = F.product(1 - F.col("returned") / F.col("watched")).over(so_far)
    return watched.select("delivery_status", "day", "returned", "watched", (1 - stay).alias("returned_share"))


REPEAT_PURCHASE_CURVES_SQL = """
WITH o AS (
    SELECT DISTINCT c.customer_unique_id AS person, o.order_id, o.order_purchase_timestamp AS bought,
           o.order_delivered_customer_date AS delivered, o.order_estimated_delivery_date AS promised
    FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL AND CAST(o.order_purchase_timestamp AS DATE) <= DATE '2018-10-17'
),
n AS (SELECT *, row_number() OVER w AS nr, lead(bought) OVER w AS again FROM o WINDOW w AS (PARTITION BY person ORDER BY bought, order_id)),
f AS (
    SELECT CAST(date_diff('day', CAST(promised AS DATE), CAST(delivered AS DATE)) AS INTEGER) AS late,
           CAST(date_diff('day', CAST(bought AS DATE), CAST(coalesce(again, TIMESTAMP '2018-10-17') AS DATE)) AS INTEGER) AS day, again IS NOT NULL AS back
    FROM n WHERE nr = 1 AND delivered IS NOT NULL
),
d AS (
    SELECT CASE WHEN late <= 0 THEN 'On Time / Early' WHEN late <= 3 THEN 'Slightly Late (1–3 days)'
                WHEN late <= 7 THEN 'Late (4–7 days)' ELSE 'Very Late (7+ days)' END AS delivery_status, day, back
    FROM f
),
k AS (SELECT delivery_status, day, count(*) FILTER (back) AS returned, count(*) AS gone FROM d GROUP BY ALL),
s AS (SELECT *, CAST(sum(gone) OVER (PARTITION BY delivery_status ORDER BY day DESC) AS BIGINT) AS watched FROM k)
SELECT delivery_status, day, returned, watched,
       1 - product(1 - returned / watched) OVER (PARTITION BY delivery_status ORDER BY day) AS returned_share
FROM s WHERE returned > 0
"""

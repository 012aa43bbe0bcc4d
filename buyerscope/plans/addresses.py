"""Where people lived, from the addresses of their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.functions import sqltext as S
from buyerscope.functions.text import fold_code, fold_name
from buyerscope.operators.ordered import asc, number_rows
from buyerscope.sources.tables import ShopTables


def address_history(t: ShopTables) -> DataFrame:
    """Each person's addresses with the time from which, and up to which, orders name them.

    Consecutive orders with one address form a period; coming back to an earlier address
    starts a new one. Names are folded, so case, accents and padding don't matter. An order
    with several addresses of a person takes the smallest by state, then city.

    Neighbours in the order of people and times are found by row number. This takes two
    sorts over all tasks, and no task has to hold everything one heavy buyer ordered.
    """
    accounts = t.customers.select(
        "customer_id", "customer_unique_id", F.struct(fold_code(F.col("customer_state")).alias("state_key"), fold_name(F.col("customer_city")).alias("city_key")).alias("address")
    ).where("customer_unique_id is not null and address.state_key is not null and address.city_key is not null")
    orders = t.shop_orders.where("order_purchase_timestamp is not null").select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("bought"))
    visits = orders.join(accounts, "customer_id").groupBy("customer_unique_id", "bought", "order_id").agg(F.min("address").alias("address"))

    rows = number_rows(visits, [asc("customer_unique_id"), asc("bought"), asc("order_id")], "row")
    before = rows.select((F.col("row") + 1).alias("row"), F.struct("customer_unique_id", "address").alias("before"))
    moved = rows.join(before, "row", "left").where(~F.struct("customer_unique_id", "address").eqNullSafe(F.col("before")))

    periods = number_rows(moved.select("customer_unique_id", "address", "bought", "row"), [asc("row")], "number")
    after = periods.select((F.col("number") - 1).alias("number"), F.struct("customer_unique_id", "bought", "row").alias("after"))
    firsts = periods.groupBy("customer_unique_id").agg(F.min("number").alias("first"))
    last_row = rows.agg(F.count(F.lit(1))).scalar()
    return (
        periods.join(after, "number", "left")
        .join(firsts, "customer_unique_id")
        .select(
            "customer_unique_id",
            (F.col("number") - F.col("first") + 1).cast("int").alias("period"),
            "address.city_key",
            "address.state_key",
            F.col("bought").alias("valid_from"),
            F.when(F.col("after.customer_unique_id") == F.col("customer_unique_id"), F.col("after.bought")).alias("valid_to"),
            (F.coalesce("after.row", last_row) - F.col("row")).alias("orders"),
        )
    )


ADDRESS_HISTORY_SQL = f"""
WITH a AS (SELECT customer_id, customer_unique_id AS person, {S.CITY_KEY} AS city_key, {S.STATE_KEY} AS state_key FROM customers),
visits AS (
    SELECT a.person, o.order_id, any_value(o.order_purchase_timestamp) AS bought, min({{'s': state_key, 'c': city_key}}) AS address
    FROM shop_orders o JOIN a ON a.customer_id = o.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL AND person IS NOT NULL AND city_key IS NOT NULL AND state_key IS NOT NULL
    GROUP BY a.person, o.order_id
),
marked AS (
    SELECT *, CASE WHEN address = lag(address) OVER w THEN 0 ELSE 1 END AS moved FROM visits WINDOW w AS (PARTITION BY person ORDER BY bought, order_id)
),
numbered AS (
    SELECT *, sum(moved) OVER (PARTITION BY person ORDER BY bought, order_id ROWS UNBOUNDED PRECEDING) AS period FROM marked
),
periods AS (SELECT person, period, any_value(address) AS address, min(bought) AS valid_from, count(*) AS orders FROM numbered GROUP BY person, period)
SELECT person AS customer_unique_id, CAST(period AS INTEGER) AS period, address.c AS city_key, address.s AS state_key, valid_from,
       lead(valid_from) OVER (PARTITION BY person ORDER BY period) AS valid_to, orders
FROM periods
"""

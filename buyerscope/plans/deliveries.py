"""How long deliveries take, and where the time goes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.functions.labels import delivery_status
from buyerscope.functions.text import fold_code
from buyerscope.operators.facts import days_between
from buyerscope.operators.ordered import group_percentiles
from buyerscope.sources.tables import ShopTables

#: Stages of a delivery, each from the end of the one before.
STAGES = (
    ("approval", "order_purchase_timestamp", "order_approved_at"),
    ("hand-over", "order_approved_at", "order_delivered_carrier_date"),
    ("transport", "order_delivered_carrier_date", "order_delivered_customer_date"),
)


def delivery_stages(t: ShopTables) -> DataFrame:
    """Median and 90th percentile of each stage's hours by customer state and delivery delay.

    Covers delivered orders of any status. A stage with an unknown time is left out for that
    order, negative durations count as they are, and an order counts once per state of its account.
    """
    delay = days_between(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    hours = lambda start, end: F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 3_600_000_000
    stages = F.array(*[F.struct(F.lit(name).alias("stage"), hours(start, end).alias("hours")) for name, start, end in STAGES])
    delivered = t.shop_orders.where("order_delivered_customer_date is not null").select("customer_id", delivery_status(delay).alias("delivery_status"), stages.alias("stages"))
    states = t.customers.select("customer_id", "customer_state").distinct()
    rows = delivered.join(states, "customer_id").select("customer_state", "delivery_status", F.inline("stages")).where("hours is not null")
    found = group_percentiles(rows, ["customer_state", "delivery_status", "stage"], "hours", {"median_hours": 50, "p90_hours": 90})
    return found.select("customer_state", "delivery_status", "stage", F.col("n").alias("orders"), "median_hours", "p90_hours")


DELIVERY_STAGES_SQL = """
WITH o AS (
    SELECT s.customer_state, o.*, date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS late
    FROM shop_orders o JOIN (SELECT DISTINCT customer_id, customer_state FROM customers) s ON s.customer_id = o.customer_id
    WHERE o.order_delivered_customer_date IS NOT NULL
),
stages AS (
    SELECT customer_state, late, 'approval' AS stage, epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS us FROM o
    UNION ALL SELECT customer_state, late, 'hand-over', epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at) FROM o
    UNION ALL SELECT customer_state, late, 'transport', epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date) FROM o
)
SELECT customer_state,
       CASE WHEN late <= 0 THEN 'On Time / Early' WHEN late <= 3 THEN 'Slightly Late (1–3 days)'
            WHEN late <= 7 THEN 'Late (4–7 days)' ELSE 'Very Late (7+ days)' END AS delivery_status,
       stage, count(*) AS orders, quantile_disc(us, 0.5) / 3.6e9 AS median_hours, quantile_disc(us, 0.9) / 3.6e9 AS p90_hours
FROM stages WHERE us IS NOT NULL GROUP BY ALL
"""


def delivery_promises(
    t: ShopTables, cut: str = "2018-04-17", kept_pct: int = 95, settled_days: int = 60, least_deliveries: int = 500, untried_days: int = 30
) -> DataFrame:
    """Days to promise for each order bought after ``cut``, learnt from deliveries up to then.

    The promise is the smallest number of days within which ``kept_pct`` percent of past
    orders to the buyer's state arrived, or of all past orders where the state has fewer than
    ``least_deliveries``. Orders of the last ``settled_days`` before the cut teach nothing, as
    only their fast deliveries are known by then; an older order still on its way is rare.
    Without any known delivery the promise is ``untried_days``. actual_days is NULL until an
    order arrives.
    """
    day = F.lit(cut).cast("date")
    bought, arrived = F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date")
    states = t.customers.groupBy("customer_id").agg(fold_code(F.min("customer_state")).alias("state"))
    took = days_between(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")).alias("actual_days")
    orders = t.shop_orders.select("order_id", "customer_id", bought.alias("bought"), arrived.alias("arrived"), took).join(states, "customer_id", "left")

    past = orders.where((F.col("bought") <= F.date_sub(day, settled_days)) & (F.col("arrived") <= day) & (F.col("actual_days") >= 0))
    # Whole days have few distinct values, and a percentile keeps one count for each.
    promise = F.expr(f"percentile_disc({kept_pct / 100}) within group (order by actual_days)").cast("int")
    by_state = past.groupBy("state").agg(promise.alias("state_days"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_deliveries)
    overall = past.agg(promise).scalar()
    return (
        orders.where(F.col("bought") > day)
        .join(by_state, "state", "left")
        .select("order_id", F.coalesce("state_days", overall, F.lit(untried_days)).alias("promised_days"), "actual_days")
    )

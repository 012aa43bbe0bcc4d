"""Purchase behaviour, geography and payment methods of delivered orders.

"Paid rows" are payment rows of delivered orders joined to the customers rows
of the order's account; repeated rows multiply. Mean spends average payment
rows, not orders, so split payments lower them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.functions import numeric as N
from buyerscope.functions import sqltext as S
from buyerscope.functions.labels import label_by_rules, spend_segment
from buyerscope.functions.text import fold_code, fold_name
from buyerscope.operators.facts import customer_orders, customer_payments, order_history, spend_by
from buyerscope.operators.shares import with_share_of_total
from buyerscope.operators.ranking import first_rows
from buyerscope.sources.tables import ShopTables



def _person_first():
    return F.col("customer_unique_id").asc_nulls_first()


def orders_per_customer(t: ShopTables) -> DataFrame:
    """How many people have 1, 2, 3, ... delivered orders, with shares of all such people.

    Unpaid orders count. The NULL person is one group.
    """
    per_person = order_history(customer_orders(t)).select("order_count")
    dist = per_person.groupBy("order_count").agg(F.count(F.lit(1)).alias("num_customers"))
    return with_share_of_total(dist, "num_customers", "pct").orderBy("order_count")


ORDERS_PER_CUSTOMER_SQL = f"""
WITH {S.CUSTOMER_ORDERS_CTE},
per_person AS (SELECT customer_unique_id, count(*) AS n FROM co GROUP BY customer_unique_id),
dist AS (SELECT n AS order_count, count(*) AS num_customers FROM per_person GROUP BY n)
SELECT order_count, num_customers, {S.pct("num_customers", "(SELECT sum(num_customers) FROM dist)")} AS pct
FROM dist
"""


def _person_spend(t: ShopTables) -> DataFrame:
    return customer_payments(t).groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("payment_value").alias("_total"),
        F.count(F.lit(1)).alias("_rows"),
    )


def top_spenders(t: ShopTables, limit: int | None = 20) -> DataFrame:
    """People by total payments on delivered orders, largest first.

    avg_order_value is the mean per paid row, not per order. Ties break by
    person ascending, NULL first; ``limit=None`` returns everyone.
    """
    out = _person_spend(t).select(
        "customer_unique_id",
        "total_orders",
        N.money(F.col("_total")).alias("total_spend"),
        N.mean(F.col("_total"), F.col("_rows"), 2).alias("avg_order_value"),
    )
    return first_rows(out, limit, F.col("total_spend").desc(), _person_first())


def top_spenders_all(t: ShopTables) -> DataFrame:
    """Payment totals of every person with a paid delivered order."""
    return top_spenders(t, limit=None)


_TOP_SPENDERS_BODY = f"""
WITH {S.PAID_ROWS_CTE}
SELECT customer_unique_id, count(DISTINCT order_id) AS total_orders,
       {S.money("sum(payment_value)")} AS total_spend,
       {S.money_mean("sum(payment_value)", "count(*)")} AS avg_order_value
FROM paid GROUP BY customer_unique_id
"""
TOP_SPENDERS_ALL_SQL = _TOP_SPENDERS_BODY
TOP_SPENDERS_SQL = _TOP_SPENDERS_BODY + """
ORDER BY total_spend DESC, customer_unique_id ASC NULLS FIRST
LIMIT 20
"""


def _spend_metrics(grouped: DataFrame, *keys: str) -> DataFrame:
    return grouped.select(
        *keys,
        "num_customers",
        "total_orders",
        N.money(F.col("revenue")).alias("total_revenue"),
        N.mean(F.col("revenue"), F.col("payment_rows"), 2).alias("avg_order_value"),
    )


def revenue_by_state(t: ShopTables) -> DataFrame:
    """People, orders and payment revenue of delivered orders per customer state as stored."""
    return (
        _spend_metrics(spend_by(customer_payments(t), "customer_state"), "customer_state")
        .orderBy(F.col("total_revenue").desc(), F.col("customer_state").asc_nulls_first())
    )


REVENUE_BY_STATE_SQL = f"""
WITH {S.PAID_ROWS_CTE}
SELECT customer_state, count(DISTINCT customer_unique_id) AS num_customers,
       count(DISTINCT order_id) AS total_orders,
       {S.money("sum(payment_value)")} AS total_revenue,
       {S.money_mean("sum(payment_value)", "count(*)")} AS avg_order_value
FROM paid GROUP BY customer_state
"""


def _city_revenue(paid: DataFrame, city: str, state: str) -> DataFrame:
    return paid.groupBy(city, state).agg(
        F.count_distinct("customer_unique_id").alias("num_customers"),
        F.sum("payment_value").alias("_total"),
        F.count(F.lit(1)).alias("_rows"),
    ).select(
        city,
        state,
        "num_customers",
        N.money(F.col("_total")).alias("total_revenue"),
        N.mean(F.col("_total"), F.col("_rows"), 2).alias("avg_order_value"),
    )


def top_cities(t: ShopTables, limit: int | None = 15) -> DataFrame:
    """City and state pairs, exactly as typed, by payment revenue of delivered orders."""
    return first_rows(
        _city_revenue(customer_payments(t), "customer_city", "customer_state"),
        limit,
        F.col("total_revenue").desc(),
        F.col("customer_city").asc_nulls_first(),
        F.col("customer_state").asc_nulls_first(),
    )


def city_revenue_all(t: ShopTables) -> DataFrame:
    """People and payment revenue of delivered orders for every city and state pair as typed."""
    return top_cities(t, limit=None)


_CITY_BODY = f"""
WITH {S.PAID_ROWS_CTE}
SELECT customer_city, customer_state, count(DISTINCT customer_unique_id) AS num_customers,
       {S.money("sum(payment_value)")} AS total_revenue,
       {S.money_mean("sum(payment_value)", "count(*)")} AS avg_order_value
FROM paid GROUP BY customer_city, customer_state
"""
CITY_REVENUE_ALL_SQL = _CITY_BODY
TOP_CITIES_SQL = _CITY_BODY + """
ORDER BY total_revenue DESC, customer_city ASC NULLS FIRST, customer_state ASC NULLS FIRST
LIMIT 15
"""


def city_revenue_normalized(t: ShopTables) -> DataFrame:
    """Revenue per city after folding case, accents and blanks in the typed names.

    'sao paulo', 'São Paulo' and ' SAO  PAULO ' share the key 'sao paulo';
    state codes are trimmed and upper-cased. NULL names stay NULL.
    """
    paid = customer_payments(t).select(
        fold_name(F.col("customer_city")).alias("city_key"),
        fold_code(F.col("customer_state")).alias("state_key"),
        "customer_unique_id",
        "payment_value",
    )
    return _city_revenue(paid, "city_key", "state_key").orderBy(
        F.col("total_revenue").desc(), F.col("city_key").asc_nulls_first(), F.col("state_key").asc_nulls_first()
    )


CITY_REVENUE_NORMALIZED_SQL = f"""
WITH {S.PAID_ROWS_CTE},
keyed AS (
    SELECT {S.CITY_KEY} AS city_key, {S.STATE_KEY} AS state_key,
           customer_unique_id, payment_value
    FROM paid
)
SELECT city_key, state_key, count(DISTINCT customer_unique_id) AS num_customers,
       {S.money("sum(payment_value)")} AS total_revenue,
       {S.money_mean("sum(payment_value)", "count(*)")} AS avg_order_value
FROM keyed GROUP BY city_key, state_key
"""


def state_spend_bands(t: ShopTables, high: float = 300, mid: float = 150) -> DataFrame:
    """Label each customer state by its exact (unrounded) mean payment per paid row.

    A mean of 299.995 is 'Mid Value' even though it rounds to 300.00.
    """
    grouped = spend_by(customer_payments(t), "customer_state")
    exact_mean = F.col("revenue").cast("decimal(20,2)") / F.col("payment_rows").cast("decimal(20,2)")
    return grouped.select(
        "customer_state",
        spend_segment(exact_mean, high, mid).alias("spend_segment"),
        "num_customers",
        N.mean(F.col("revenue"), F.col("payment_rows"), 2).alias("avg_spend"),
        N.money(F.col("revenue")).alias("total_revenue"),
    ).orderBy(F.col("avg_spend").desc(), F.col("customer_state").asc_nulls_first())


STATE_SPEND_BANDS_SQL = f"""
WITH {S.PAID_ROWS_CTE},
g AS (SELECT customer_state, count(DISTINCT customer_unique_id) AS num_customers,
             {S.cents("sum(payment_value)")} AS total_cents, count(*) AS n
      FROM paid GROUP BY customer_state)
SELECT customer_state,
       CASE WHEN total_cents >= 30000 * n THEN 'High Value'
            WHEN total_cents >= 15000 * n THEN 'Mid Value'
            ELSE 'Low Value' END AS spend_segment,
       num_customers,
       ({S.half_up_div("total_cents", "n", 0)}) / 100.0 AS avg_spend,
       total_cents / 100.0 AS total_revenue
FROM g
"""


def payment_method_segments(t: ShopTables) -> DataFrame:
    """People, spend and instalments per payment type over delivered orders' payments only."""
    inst = F.col("payment_installments")
    return (
        customer_payments(t)
        .groupBy("payment_type")
        .agg(
            F.count_distinct("customer_unique_id").alias("num_customers"),
            F.sum("payment_value").alias("_total"),
            F.count(F.lit(1)).alias("_rows"),
            F.sum(inst).alias("_inst_sum"),
            F.count(inst).alias("_inst_rows"),
        )
        .select(
            "payment_type",
            "num_customers",
            N.mean(F.col("_total"), F.col("_rows"), 2).alias("avg_spend"),
            N.money(F.col("_total")).alias("total_revenue"),
            N.mean(F.col("_inst_sum"), F.col("_inst_rows"), 1).alias("avg_installments"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("payment_type").asc_nulls_first())
    )


PAYMENT_METHOD_SEGMENTS_SQL = f"""
WITH {S.PAID_ROWS_CTE}
SELECT payment_type, count(DISTINCT customer_unique_id) AS num_customers,
       {S.money_mean("sum(payment_value)", "count(*)")} AS avg_spend,
       {S.money("sum(payment_value)")} AS total_revenue,
       {S.int_mean("sum(payment_installments)", "count(payment_installments)", 1)} AS avg_installments
FROM paid GROUP BY payment_type
"""


def revenue_movements(t: ShopTables) -> DataFrame:
    """Each month's change in revenue by people who are new, returned, spent more, less or the same, or stayed away.

    The changes of a month add up to its revenue minus that of the month before. Every
    calendar month counts, also one without any payment.
    """
    bought = F.col("order_purchase_timestamp")
    paid = customer_payments(t).where(bought.isNotNull()).withColumn("month", F.year(bought) * 12 + F.month(bought) - 1)
    monthly = paid.groupBy("customer_unique_id", "month").agg(F.sum("payment_value").alias("spent"))
    # A person has one row for each calendar month at most.
    history = Window.partitionBy("customer_unique_id").orderBy("month")
    seen = monthly.select(
        "month", "spent", F.lag("month").over(history).alias("before"), F.lag("spent").over(history).alias("spent_before"), F.lead("month").over(history).alias("after")
    )
    in_both = F.col("before") == F.col("month") - 1
    change = F.when(in_both, F.col("spent") - F.col("spent_before")).otherwise(F.col("spent"))
    movement = label_by_rules([(F.col("before").isNull(), "new"), (~in_both, "returned"), (change > 0, "more"), (change < 0, "less")], "same")
    now = F.struct(F.col("month").alias("month"), movement.alias("movement"), change.alias("change"))
    away = F.struct((F.col("month") + 1).alias("month"), F.lit("away").alias("movement"), (-F.col("spent")).alias("change"))
    stays_away = (F.coalesce("after", F.lit(0)) != F.col("month") + 1) & (F.col("month") < monthly.agg(F.max("month")).scalar())
    moves = seen.select(F.inline(F.when(stays_away, F.array(now, away)).otherwise(F.array(now))))
    totals = moves.groupBy("month", "movement").agg(F.count(F.lit(1)).alias("people"), F.sum("change").cast("decimal(20,2)").alias("change"))
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return totals.select(name.alias("month"), "movement", "people", "change")


REVENUE_MOVEMENTS_SQL = f"""
WITH {S.PAID_ROWS_CTE},
spent AS (
    SELECT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp) AS month, sum(payment_value) AS total
    FROM paid WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM spent),
firsts AS (SELECT person, min(month) AS first FROM spent GROUP BY person),
pairs AS (
    SELECT m.month, f.first, s.total AS now, b.total AS before
    FROM months m CROSS JOIN firsts f
    LEFT JOIN spent s ON s.month = m.month AND s.person IS NOT DISTINCT FROM f.person
    LEFT JOIN spent b ON b.month = m.month - INTERVAL 1 MONTH AND b.person IS NOT DISTINCT FROM f.person
    WHERE s.total IS NOT NULL OR b.total IS NOT NULL
)
SELECT strftime(month, '%Y-%m') AS month,
       CASE WHEN now IS NULL THEN 'away' WHEN first = month THEN 'new' WHEN before IS NULL THEN 'returned'
            WHEN now > before THEN 'more' WHEN now < before THEN 'less' ELSE 'same' END AS movement,
       count(*) AS people, CAST(sum(coalesce(now, 0) - coalesce(before, 0)) AS DECIMAL(20,2)) AS change
FROM pairs GROUP BY ALL
"""

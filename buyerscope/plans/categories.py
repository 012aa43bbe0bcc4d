"""Product categories: item revenue, state mix and review scores.

Revenue here is item price without freight, so it need not agree with the
payment revenue of the spend analyses. Order lines join products on
``product_id``; lines with a NULL or unknown product drop out.

One best-selling product sits on about a tenth of all lines. The join to
products is left to Spark: a products table under the broadcast threshold is
broadcast (a size-checked decision), and a larger one goes through a shuffle
join whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.functions import numeric as N
from buyerscope.functions import sqltext as S
from buyerscope.operators.facts import account_people, customer_orders, orders_with_status
from buyerscope.operators.ranking import first_rows
from buyerscope.sources.tables import ShopTables

BIG_STATES = ("SP", "RJ", "MG", "RS", "PR")


def _category_first():
    return F.col("product_category_name").asc_nulls_first()


def _lines_with_category(t: ShopTables) -> DataFrame:
    products = t.products.select("product_id", "product_category_name")
    return t.order_items.select("order_id", "product_id", "price").join(products, "product_id")


def top_categories(t: ShopTables, limit: int | None = 10) -> DataFrame:
    """Categories by item revenue over order lines of any order status."""
    out = (
        _lines_with_category(t)
        .groupBy("product_category_name")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("price").alias("_total"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .select(
            "product_category_name",
            "total_orders",
            N.money(F.col("_total")).alias("total_revenue"),
            N.mean(F.col("_total"), F.col("_rows"), 2).alias("avg_item_price"),
        )
    )
    return first_rows(out, limit, F.col("total_revenue").desc(), _category_first())


def category_revenue_all(t: ShopTables) -> DataFrame:
    """Orders and item revenue for every product category."""
    return top_categories(t, limit=None)


_CATEGORY_BODY = f"""
SELECT pr.product_category_name, count(DISTINCT i.order_id) AS total_orders,
       {S.money("sum(i.price)")} AS total_revenue,
       {S.money_mean("sum(i.price)", "count(*)")} AS avg_item_price
FROM order_items i JOIN products pr ON pr.product_id = i.product_id
GROUP BY pr.product_category_name
"""
CATEGORY_REVENUE_ALL_SQL = _CATEGORY_BODY
TOP_CATEGORIES_SQL = _CATEGORY_BODY + """
ORDER BY total_revenue DESC, product_category_name ASC NULLS FIRST
LIMIT 10
"""


def category_by_state(t: ShopTables, states: Sequence[str] = BIG_STATES) -> DataFrame:
    """Item lines and item revenue per category in a fixed list of states, delivered orders only.

    ``orders`` counts joined line rows, not distinct orders. States match
    exactly ('sp' is not 'SP'); the state filter reaches the customers scan.
    """
    co = customer_orders(t).filter(F.col("customer_state").isin(list(states))).select("order_id", "customer_state")
    lines = _lines_with_category(t)
    return (
        co.join(lines, "order_id")
        .groupBy("customer_state", "product_category_name")
        .agg(F.count(F.lit(1)).alias("orders"), N.money(F.sum("price")).alias("revenue"))
        .orderBy(F.col("customer_state").asc_nulls_first(), F.col("revenue").desc(), _category_first())
    )


CATEGORY_BY_STATE_SQL = f"""
WITH {S.CUSTOMER_ORDERS_CTE}
SELECT co.customer_state, pr.product_category_name, count(*) AS orders,
       {S.money("sum(i.price)")} AS revenue
FROM co JOIN order_items i ON i.order_id = co.order_id
JOIN products pr ON pr.product_id = i.product_id
WHERE co.customer_state IN ('SP', 'RJ', 'MG', 'RS', 'PR')
GROUP BY co.customer_state, pr.product_category_name
"""


def category_reviews(t: ShopTables, more_than: int = 100, limit: int | None = 10) -> DataFrame:
    """Best-reviewed categories among those with more than ``more_than`` review-line pairs.

    A review counts once per matched line of its order (any status), so an
    order with three lines weighs its review three times.
    """
    reviews = t.order_reviews.select("order_id", "review_score")
    orders = t.shop_orders.select("order_id")
    lines = _lines_with_category(t).select("order_id", "product_category_name")
    score = F.col("review_score")
    out = (
        reviews.join(orders, "order_id")
        .join(lines, "order_id")
        .groupBy("product_category_name")
        .agg(N.exact_mean_of(score, 2).alias("avg_review"), F.count(F.lit(1)).alias("review_count"))
        .filter(F.col("review_count") > more_than)
    )
    return first_rows(out, limit, F.col("avg_review").desc(), _category_first())


def category_reviews_all(t: ShopTables) -> DataFrame:
    """Mean review score and review-line count for every category."""
    return category_reviews(t, more_than=0, limit=None)


_CATEGORY_REVIEWS_BODY = f"""
SELECT pr.product_category_name,
       {S.int_mean("sum(r.review_score)", "count(r.review_score)", 2)} AS avg_review,
       count(*) AS review_count
FROM order_reviews r
JOIN shop_orders o ON o.order_id = r.order_id
JOIN order_items i ON i.order_id = o.order_id
JOIN products pr ON pr.product_id = i.product_id
GROUP BY pr.product_category_name
"""
CATEGORY_REVIEWS_ALL_SQL = _CATEGORY_REVIEWS_BODY
CATEGORY_REVIEWS_SQL = _CATEGORY_REVIEWS_BODY + """
HAVING count(*) > 100
ORDER BY avg_review DESC, product_category_name ASC NULLS FIRST
LIMIT 10
"""


CUBE_LEVELS = ("month", "customer_state", "product_category_name")


def _mark_first_rows(ids: DataFrame) -> DataFrame:
    """Add ``first_0`` to ``first_7``: whether an id counts by this row in the cube's total with that grouping id.

    ``ids`` has one row for each kind, id and combination of the levels. Of those that fall into
    the same group of a total, one is marked, so that adding up the marks counts each id once.
    """
    month, state, category = CUBE_LEVELS
    bits = {month: 4, state: 2, category: 1}
    ids = ids.withColumn("first_0", F.lit(True))
    # Totals whose columns begin the same order share its sort.
    for order in ((month, state, category), (state, category, month), (category, month, state)):
        rows = Window.partitionBy("kind", "id").orderBy(*order)
        ids = ids.withColumns({"place": F.row_number().over(rows), **{f"{c}_before": F.lag(c).over(rows) for c in order[:2]}})
        first = F.col("place") == 1
        for size in range(3):
            if size:
                first = first | ~F.col(order[size - 1]).eqNullSafe(F.col(f"{order[size - 1]}_before"))
            ids = ids.withColumn(f"first_{sum(bits[c] for c in order[size:])}", first)
    return ids


def sales_cube(t: ShopTables) -> DataFrame:
    """Item revenue, orders and people by month, state and category, with subtotals over every subset.

    Delivered order lines only; repeated rows multiply revenue. A total has NULL and a true
    flag for each column that it leaves out, while a NULL of the data is a group with a false
    flag. Orders and people are counted afresh at each level, but before the eightfold expansion
    of the cube, which then starts from one row for each month, state and category.
    """
    orders = orders_with_status(t).select("order_id", "customer_id", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month"))
    people = t.customers.select("customer_id", "customer_unique_id", "customer_state")
    lines = t.order_items.select("order_id", "product_id", "price").join(t.products.select("product_id", "product_category_name"), "product_id")
    # Revenue goes with the orders; the NULL person is nobody.
    ids = (
        lines.join(orders, "order_id")
        .join(people, "customer_id")
        .select(*CUBE_LEVELS, F.expr("stack(2, 'orders', order_id, price, 'people', customer_unique_id, NULL) AS (kind, id, price)"))
        .where("id IS NOT NULL")
        .groupBy("kind", "id", *CUBE_LEVELS)
        .agg(F.sum("price").alias("price"))
    )
    totals = range(2 ** len(CUBE_LEVELS))
    counts = [F.count_if((F.col("kind") == kind) & F.col(f"first_{i}")).alias(f"{kind}_{i}") for kind in ("orders", "people") for i in totals]
    sales = _mark_first_rows(ids).groupBy(*CUBE_LEVELS).agg(F.sum("price").alias("price"), *counts)
    flags = dict(zip(CUBE_LEVELS, ("all_months", "all_states", "all_categories"), strict=True))
    return sales.cube(*CUBE_LEVELS).agg(
        *[(F.grouping(column) == 1).alias(flag) for column, flag in flags.items()],
        *[F.get(F.array(*[F.sum(f"{kind}_{i}") for i in totals]), F.grouping_id().cast("int")).alias(kind) for kind in ("orders", "people")],
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
    )


SALES_CUBE_SQL = """
SELECT month, customer_state, product_category_name,
       GROUPING(month) = 1 AS all_months, GROUPING(customer_state) = 1 AS all_states, GROUPING(product_category_name) = 1 AS all_categories,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS people, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM (
    SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, c.customer_state, p.product_category_name,
           o.order_id, c.customer_unique_id, i.price
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    JOIN customers c ON c.customer_id = o.customer_id
    JOIN products p ON p.product_id = i.product_id
)
GROUP BY CUBE (month, customer_state, product_category_name)
"""


def category_affinity(t: ShopTables) -> DataFrame:
    """Pairs of categories that the same people bought, and how much more often than by chance.

    lift compares the people who bought both with what independent purchases would give.
    People with the same set of categories are counted together before pairs are formed, so
    the pairs grow with the number of different sets and not with the number of people.
    """
    lines = t.order_items.select("order_id", "product_id").join(
        t.products.where("product_category_name is not null").select("product_id", "product_category_name"), "product_id"
    )
    orders = orders_with_status(t).select("order_id", "customer_id")
    bought = lines.join(orders, "order_id").join(account_people(t), "customer_id")
    sets = (
        bought.groupBy("customer_unique_id")
        .agg(F.sort_array(F.collect_set("product_category_name")).alias("categories"))
        .groupBy("categories")
        .agg(F.count(F.lit(1)).alias("people"))
    )
    # A category paired with itself counts all its buyers.
    pairs = F.transform("categories", lambda a: F.transform(F.filter("categories", lambda b: b >= a), lambda b: F.struct(a.alias("category_a"), b.alias("category_b"))))
    counts = sets.select("people", F.inline(F.flatten(pairs))).groupBy("category_a", "category_b").agg(F.sum("people").alias("people_both"))
    buyers = counts.where("category_a = category_b")
    buyers_a = buyers.select("category_a", F.col("people_both").alias("people_a"))
    buyers_b = buyers.select("category_b", F.col("people_both").alias("people_b"))
    everyone = sets.agg(F.sum("people")).scalar()
    both, a, b = (F.col(c).cast("double") for c in ("people_both", "people_a", "people_b"))
    return (
        counts.where("category_a < category_b")
        .join(buyers_a, "category_a")
        .join(buyers_b, "category_b")
        .select("category_a", "category_b", "people_both", "people_a", "people_b", (both * everyone / (a * b)).alias("lift"))
    )


CATEGORY_AFFINITY_SQL = """
WITH bought AS (
    SELECT DISTINCT c.customer_unique_id AS person, p.product_category_name AS category
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    JOIN customers c ON c.customer_id = o.customer_id
    JOIN products p ON p.product_id = i.product_id
    WHERE c.customer_unique_id IS NOT NULL AND p.product_category_name IS NOT NULL
),
buyers AS (SELECT category, count(*) AS n FROM bought GROUP BY category),
pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS people_both
    FROM bought a JOIN bought b ON b.person = a.person AND b.category > a.category GROUP BY ALL
)
SELECT category_a, category_b, people_both, a.n AS people_a, b.n AS people_b,
       CAST(people_both AS DOUBLE) * (SELECT count(DISTINCT person) FROM bought) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN buyers a ON a.category = category_a JOIN buyers b ON b.category = category_b
"""

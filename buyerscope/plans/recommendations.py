"""Products to offer each person, learnt from what people have bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.operators.facts import account_people, orders_with_status
from buyerscope.operators.ordered import asc, desc, number_rows
from buyerscope.plans.prediction import CUT, END
from buyerscope.session import ensure_checkpointing
from buyerscope.sources.tables import ShopTables


def _dated(after: str | None, until: str) -> Column:
    day = F.col("day")
    return (day <= F.lit(until).cast("date")) & (F.lit(True) if after is None else day > F.lit(after).cast("date"))


def ranked_products(bought: DataFrame, weight: float) -> DataFrame:
    """For each taste (a category) all products with their place, from 1, the best.

    A product's score is the share of the taste's buyers who bought it beside another
    product of that category. It leans on the product's share among all people as if
    ``weight`` more buyers had shown it, so chance finds among few buyers don't count.
    ``bought`` has one row for each person and product: person, product_id, category.
    """
    tastes = bought.groupBy("person", F.col("category").alias("taste")).agg(F.count(F.lit(1)).alias("n"))
    beside = (F.col("category") != F.col("taste")) | (F.col("n") > 1)
    together = tastes.join(bought, "person").where(beside).groupBy("taste", "product_id").agg(F.count(F.lit(1)).alias("together"))
    buyers = tastes.groupBy("taste").agg(F.count(F.lit(1)).alias("buyers"))
    people = bought.agg(F.count_distinct("person")).scalar()
    popular = bought.groupBy("product_id").agg((F.count(F.lit(1)) / people).alias("share"))
    # Every product has a place for every taste: the catalogue times its few categories.
    places = popular.withColumn("taste", F.explode(buyers.agg(F.collect_list("taste")).scalar())).join(buyers, "taste")
    score = (F.coalesce("together", F.lit(0)) + F.lit(weight) * F.col("share")) / (F.col("buyers") + F.lit(weight))
    scored = places.join(together, ["taste", "product_id"], "left").select("taste", "product_id", score.alias("score"))
    rows = number_rows(scored, [asc("taste"), desc("score"), asc("product_id")], "row")
    firsts = rows.groupBy("taste").agg(F.min("row").alias("first"))
    return rows.join(firsts, "taste").select("taste", "product_id", (F.col("row") - F.col("first") + 1).alias("place"))


def product_recommendations(t: ShopTables, cut: str = CUT, end: str = END, k: int = 5, weight: float = 1000.0) -> DataFrame:
    """``k`` products that each person lacks, best first, and whether the person later bought them.

    Offers follow from purchases up to ``cut``: a person's taste is the category of which they
    have most products, and the best products for that taste that they lack are offered.
    Someone with m products needs the first k + m places at most, so the work grows with
    the purchases and not with people times products.
    """
    ensure_checkpointing(t.spark)
    orders = orders_with_status(t).select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("day"))
    products = t.products.select("product_id", F.coalesce("product_category_name", F.lit("")).alias("category"))
    lines = t.order_items.select("order_id", "product_id").join(products, "product_id").join(orders.where(_dated(None, end)), "order_id")
    purchases = lines.join(account_people(t), "customer_id").select(F.col("customer_unique_id").alias("person"), "product_id", "category", "day")
    bought = purchases.where(_dated(None, cut)).select("person", "product_id", "category").distinct().checkpoint(eager=True)
    later = purchases.where(_dated(cut, end)).select("person", "product_id", F.lit(True).alias("later")).distinct()

    counts = bought.groupBy("person", "category").agg(F.count(F.lit(1)).alias("n"))
    people = counts.groupBy("person").agg(F.max(F.struct("n", "category"))["category"].alias("taste"), F.sum("n").alias("owned"))
    wanted = people.select("person", "taste", F.explode(F.sequence(F.lit(1), F.col("owned") + k)).alias("place"))
    offers = wanted.join(ranked_products(bought, weight), ["taste", "place"]).join(bought, ["person", "product_id"], "left_anti")
    best = Window.partitionBy("person").orderBy("place")
    ranked = offers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(later, ["person", "product_id"], "left").select(
        F.col("person").alias("customer_unique_id"), "rank", "product_id", F.col("later").isNotNull().alias("bought_later")
    )

"""Models that learn from past buying what people will do next."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscope.operators.facts import DELIVERED, account_people, days_between
from buyerscope.plans.orders import order_mart
from buyerscope.session import ensure_checkpointing
from buyerscope.sources.tables import ShopTables

CUT = "2018-04-17"
END = "2018-10-17"

FEATURES = ("repeat_buyer", "log_orders", "log_recency", "log_tenure", "log_gap", "log_paid", "log_items", "avg_review", "late")


def _on_or_before(day: str) -> Column:
    return F.to_date("order_purchase_timestamp") <= F.lit(day).cast("date")


def buying_history(purchases: DataFrame, as_of: str) -> DataFrame:
    """Features of every person with a purchase dated on or before ``as_of``, from those purchases alone."""
    when = F.lit(as_of).cast("date")
    people = purchases.where(_on_or_before(as_of)).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_purchase_timestamp").alias("first"),
        F.max("order_purchase_timestamp").alias("last"),
        F.sum("paid_value").cast("double").alias("paid"),
        F.sum("items").cast("double").alias("items"),
        F.avg("avg_review").alias("avg_review"),
        F.avg((F.col("delay_days") > 0).cast("double")).alias("late"),
    )
    orders = F.col("orders").cast("double")
    return people.select(
        "customer_unique_id",
        (orders > 1).cast("double").alias("repeat_buyer"),
        F.log(orders).alias("log_orders"),
        F.log1p(days_between(when, F.col("last"))).alias("log_recency"),
        F.log1p(days_between(when, F.col("first"))).alias("log_tenure"),
        F.log1p(days_between(F.col("last"), F.col("first")) / orders).alias("log_gap"),
        F.log1p(F.greatest("paid", F.lit(0.0))).alias("log_paid"),
        F.log1p("items").alias("log_items"),
        F.coalesce("avg_review", F.lit(3.0)).alias("avg_review"),
        F.coalesce("late", F.lit(0.0)).alias("late"),
    )


def with_outcome(people: DataFrame, purchases: DataFrame, after: str, until: str) -> DataFrame:
    """Add bought_again: whether the person has a purchase dated after ``after`` and on or before ``until``."""
    again = purchases.where(~_on_or_before(after) & _on_or_before(until)).select("customer_unique_id", F.lit(True).alias("again")).distinct()
    return people.join(again, "customer_unique_id", "left").withColumn("bought_again", F.col("again").isNotNull()).drop("again")


def repeat_purchase_scores(t: ShopTables, cut: str = CUT, end: str = END) -> DataFrame:
    """Probability that each person buys again between ``cut`` and ``end``, and whether they did.

    A logistic regression learns from the period of equal length before ``cut``: what people
    had bought when it began, and who bought again within it. So no order after ``cut`` has
    any part in a score. Where that period has no people, or all of them did the same, every
    score is the smoothed share of those who came back.
    """
    length = dt.date.fromisoformat(end) - dt.date.fromisoformat(cut)
    earlier = str(dt.date.fromisoformat(cut) - length)
    orders = order_mart(t).where((F.col("order_status") == DELIVERED) & F.col("order_purchase_timestamp").isNotNull())
    ensure_checkpointing(t.spark)
    wanted = ("customer_id", "order_purchase_timestamp", "paid_value", "items", "avg_review", "delay_days")
    purchases = orders.select(*wanted).join(account_people(t), "customer_id").checkpoint(eager=True)

    people = with_outcome(buying_history(purchases, cut), purchases, cut, end)
    known = with_outcome(buying_history(purchases, earlier), purchases, earlier, cut).withColumn("label", F.col("bought_again").cast("double")).checkpoint(eager=True)
    n, back = known.agg(F.count(F.lit(1)), F.count_if("bought_again")).first()
    if back in (0, n):
        return people.select("customer_unique_id", F.lit((back + 1) / (n + 2)).alias("score"), "bought_again")
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LogisticRegression(regParam=0.001)]).fit(known)
    return model.transform(people).select("customer_unique_id", vector_to_array("probability")[1].alias("score"), "bought_again")

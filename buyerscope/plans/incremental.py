"""Incremental refresh of a stored per-person RFM metrics table.

New payment rows arrive in batches. Each run joins one batch to delivered
orders and their accounts, aggregates it per person and upserts the stored
table: new people are inserted; for people already stored the latest purchase
is the later of the two, and frequency and monetary add up.

An order's payments may arrive in several batches. Beside the metrics, each run
therefore writes the orders it counted for the first time, and an order found
there adds to a person's spend but not to their frequency. The store's commit
log records merged batches, so re-running a merged batch changes nothing and a
crashed run can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buyerscope.operators import facts
from buyerscope.operators.key_filters import likely_rows, mark_likely
from buyerscope.plans.rfm import AS_OF
from buyerscope.session import ensure_checkpointing
from buyerscope.sources.snapshots import VersionedTable
from buyerscope.sources.tables import ShopTables

STORE_SCHEMA = T.StructType(
    [
        T.StructField("customer_unique_id", T.StringType(), True),
        T.StructField("last_purchase", T.TimestampNTZType(), True),
        T.StructField("recency_days", T.IntegerType(), True),
        T.StructField("frequency", T.LongType(), True),
        T.StructField("monetary", T.DecimalType(20, 2), True),
    ]
)

COUNTED_SCHEMA = T.StructType(
    [
        T.StructField("customer_unique_id", T.StringType(), True),
        T.StructField("order_id", T.StringType(), True),
        T.StructField("version", T.LongType(), True),
    ]
)


def rfm_store(spark, path: str) -> VersionedTable:
    return VersionedTable(spark, path, STORE_SCHEMA)


def merge_rfm(stored: DataFrame, delta: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Upsert per-person deltas (last_purchase, frequency, monetary) into stored metrics.

    A full outer join on the person (NULL is one person, matched null-safely).
    """
    s = stored.alias("s")
    d = delta.alias("d")
    joined = s.join(d, F.col("s.customer_unique_id").eqNullSafe(F.col("d.customer_unique_id")), "full_outer")
    in_delta = F.col("d.frequency").isNotNull()
    person = F.when(in_delta, F.col("d.customer_unique_id")).otherwise(F.col("s.customer_unique_id"))
    last = F.greatest(F.col("s.last_purchase"), F.col("d.last_purchase"))
    return joined.select(
        person.alias("customer_unique_id"),
        last.alias("last_purchase"),
        facts.days_between(F.lit(as_of).cast("date"), last).cast("int").alias("recency_days"),
        (F.coalesce(F.col("s.frequency"), F.lit(0)) + F.coalesce(F.col("d.frequency"), F.lit(0))).cast("bigint").alias("frequency"),
        (F.coalesce(F.col("s.monetary"), F.lit(0)) + F.coalesce(F.col("d.monetary"), F.lit(0)))
        .cast("decimal(20,2)")
        .alias("monetary"),
    )


def batch_orders(t: ShopTables, new_payments: DataFrame) -> DataFrame:
    """Purchase time and payment total of newly arrived payment rows, per person and order.

    Only orders and accounts that the batch may name are shuffled, so the work follows the batch.
    """
    orders = likely_rows(facts.orders_with_status(t), "order_id", new_payments)
    accounts = likely_rows(t.customers, "customer_id", orders)
    paid = facts.customer_payments(t.replace(order_payments=new_payments, shop_orders=orders, customers=accounts))
    return paid.groupBy("customer_unique_id", "order_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"), F.sum("payment_value").alias("spend")
    )


def mark_counted(orders: DataFrame, counted: DataFrame) -> DataFrame:
    """Add ``is_new``: whether the person's order is missing from ``counted``.

    Only counted orders that the batch names again go through the second join,
    so its size follows the batch and not the history.
    """
    again = likely_rows(counted, "order_id", orders).join(orders.select("order_id").distinct(), "order_id", "left_semi").select(
        F.col("customer_unique_id").alias("_person"), F.col("order_id").alias("_order")
    )
    same = (F.col("order_id") == F.col("_order")) & F.col("customer_unique_id").eqNullSafe(F.col("_person"))
    return orders.join(again.distinct(), same, "left").withColumn("is_new", F.col("_order").isNull()).drop("_person", "_order")


def refresh_rfm(t: ShopTables, store: VersionedTable, batch: str, new_payments: DataFrame, as_of: str = AS_OF) -> bool:
    """Merge one batch of new payment rows into the store; False if it was merged before."""
    if batch in store.merged_batches():
        return False
    version = (store.latest_version() or 0) + 1
    counted_path = f"{store.path}/_counted_orders"
    orders = batch_orders(t, new_payments)
    if version > 1:
        # What a crashed run left under this version was never committed.
        counted = store.spark.read.schema(COUNTED_SCHEMA).parquet(counted_path).filter(F.col("version") < version)
        orders = mark_counted(orders, counted)
    else:
        orders = orders.withColumn("is_new", F.lit(True))
    ensure_checkpointing(store.spark)
    orders = orders.checkpoint(eager=True)
    first_seen = orders.filter("is_new").select("customer_unique_id", "order_id")
    first_seen.write.mode("overwrite").parquet(f"{counted_path}/version={version}")
    delta = orders.groupBy("customer_unique_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.count_if("is_new").alias("frequency"),
        F.sum("spend").alias("monetary"),
    )
    stored = mark_likely(store.read_or_empty(), "customer_unique_id", delta)
    touched, others = (stored.where(rows).drop("_likely") for rows in ("_likely", "not _likely"))
    # Nobody else's metrics change, apart from the days up to ``as_of``.
    others = others.withColumn("recency_days", facts.days_between(F.lit(as_of).cast("date"), F.col("last_purchase")).cast("int"))
    return store.commit(merge_rfm(touched, delta, as_of).unionByName(others), batch)

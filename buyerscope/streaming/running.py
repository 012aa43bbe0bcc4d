"""Structured Streaming jobs that keep analysis results current as rows arrive.

Each job reads one table as a file stream (new Parquet files landing in a
folder) and writes its running result after every micro-batch to a
:class:`~buyerscope.sources.snapshots.VersionedTable`, keyed by the batch id.
The stream's checkpoint records progress, so a stopped job restarts after the
last committed batch. A batch that is replayed after a failure finds its id in
the table's commit log and is not applied twice.

Two kinds of state are used:

* Aggregates that Spark can maintain itself (counts and sums per status,
  payment type or delay band) use native streaming aggregation in complete
  mode; the state lives in the checkpoint's state store.
* Results that need a distinct count or a per-key minimum that can move back
  in time (first orders per account, distinct orders per person) keep their
  per-key state in versioned tables merged inside ``foreachBatch``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from buyerscope.functions import numeric as N
from buyerscope.functions.labels import delivery_status
from buyerscope.operators import facts
from buyerscope.sources.schemas import SCHEMAS
from buyerscope.sources.snapshots import VersionedTable
from buyerscope.sources.tables import ShopTables

AS_OF = "2018-10-17"


def read_table_stream(
    spark: SparkSession, folder: str, name: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in ``folder``.

    ``file_pattern`` (a glob on file names) picks the table's files when
    several tables share the folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(stream_writer, checkpoint: str, once: bool) -> StreamingQuery:
    """Start the stream; with ``once``, wait until it has read all that is there."""
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _complete_mode_job(
    aggregated: DataFrame, finish: Callable[[DataFrame], DataFrame], result: VersionedTable, checkpoint: str, once: bool
) -> None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        result.commit(finish(batch), str(batch_id))

    result.query = _run(aggregated.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint, once)


# ---------------------------------------------------------------- order status


ORDER_STATUS_SCHEMA = T.StructType(
    [T.StructField("order_status", T.StringType(), True), T.StructField("order_count", T.LongType(), True)]
)


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Running order rows per status. Late rows are never dropped: there is no watermark."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))


# Final counts after every row: the same as counting the whole table.
ORDER_STATUS_COUNTS_SQL = "SELECT order_status, count(*) AS order_count FROM shop_orders GROUP BY order_status"


def run_order_status_counts(orders: DataFrame, result_path: str, checkpoint: str, once: bool = True) -> VersionedTable:
    result = VersionedTable(orders.sparkSession, result_path, ORDER_STATUS_SCHEMA)
    _complete_mode_job(order_status_counts(orders), lambda b: b, result, checkpoint, once)
    return result


# ---------------------------------------------------------------- payment methods


PAYMENT_USAGE_SCHEMA = T.StructType(
    [
        T.StructField("payment_type", T.StringType(), True),
        T.StructField("usage_count", T.LongType(), True),
        T.StructField("avg_payment", T.DoubleType(), True),
        T.StructField("total_revenue", T.DoubleType(), True),
    ]
)


def payment_usage_state(payments: DataFrame) -> DataFrame:
    """Running rows and exact decimal total per payment type."""
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("usage_count"), F.sum("payment_value").alias("_total")
    )


def finish_payment_usage(state: DataFrame) -> DataFrame:
    return state.select(
        "payment_type",
        "usage_count",
        N.mean(F.col("_total"), F.col("usage_count"), 2).alias("avg_payment"),
        N.money(F.col("_total")).alias("total_revenue"),
    )


def run_payment_method_usage(payments: DataFrame, result_path: str, checkpoint: str, once: bool = True) -> VersionedTable:
    result = VersionedTable(payments.sparkSession, result_path, PAYMENT_USAGE_SCHEMA)
    _complete_mode_job(payment_usage_state(payments), finish_payment_usage, result, checkpoint, once)
    return result


# ---------------------------------------------------------------- delivery delay


DELIVERY_DELAY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_status", T.StringType(), True),
        T.StructField("orders", T.LongType(), True),
        T.StructField("avg_review_score", T.DoubleType(), True),
    ]
)


def delivery_delay_state(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Running review rows and score sums per delay band.

    ``reviews`` is a stream; ``orders`` is a complete table joined to each
    micro-batch (a stream-static inner join).
    """
    banded = orders.filter(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id",
        delivery_status(
            facts.days_between(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
        ).alias("delivery_status"),
    )
    return (
        reviews.select("order_id", "review_score")
        .join(banded, "order_id")
        .groupBy("delivery_status")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("review_score").alias("_score_sum"),
            F.count("review_score").alias("_scored"),
        )
    )


def finish_delivery_delay(state: DataFrame) -> DataFrame:
    return state.select(
        "delivery_status", "orders", N.mean(F.col("_score_sum"), F.col("_scored"), 2).alias("avg_review_score")
    )


def run_delivery_delay_reviews(
    reviews: DataFrame, orders: DataFrame, result_path: str, checkpoint: str, once: bool = True
) -> VersionedTable:
    result = VersionedTable(reviews.sparkSession, result_path, DELIVERY_DELAY_SCHEMA)
    _complete_mode_job(delivery_delay_state(reviews, orders), finish_delivery_delay, result, checkpoint, once)
    return result


# ---------------------------------------------------------------- first orders per month


ACCOUNT_FIRSTS_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType(), True), T.StructField("first_time", T.TimestampNTZType(), True)]
)
MONTHLY_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType(), True), T.StructField("new_customers", T.LongType(), True)]
)


def merge_first_times(stored: DataFrame, orders_batch: DataFrame) -> DataFrame:
    """Per account, the earlier of the stored first time and the batch's earliest order."""
    batch = (
        orders_batch.filter(F.col("customer_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_purchase_timestamp").alias("_batch_first"))
    )
    return stored.join(batch, "customer_id", "full_outer").select(
        "customer_id", F.least(F.col("first_time"), F.col("_batch_first")).alias("first_time")
    )


def months_of_first_times(firsts: DataFrame, customers: DataFrame) -> DataFrame:
    return (
        firsts.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy(F.date_format("first_time", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("customer_unique_id").alias("new_customers"))
    )


def run_monthly_new_customers(
    orders: DataFrame, customers: DataFrame, state_path: str, result_path: str, checkpoint: str, once: bool = True
) -> VersionedTable:
    """People per month of accounts' first orders, kept current as orders arrive.

    A late order with an earlier time moves its account to an earlier month.
    """
    spark = orders.sparkSession
    state = VersionedTable(spark, state_path, ACCOUNT_FIRSTS_SCHEMA)
    result = VersionedTable(spark, result_path, MONTHLY_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        key = str(batch_id)
        if key not in state.merged_batches():
            state.commit(merge_first_times(state.read_or_empty(), batch), key)
        if key not in result.merged_batches():
            result.commit(months_of_first_times(state.read_or_empty(), customers), key)

    result.query = _run(orders.writeStream.foreachBatch(write_batch), checkpoint, once)
    return result


# ---------------------------------------------------------------- RFM metrics


ORDER_SPEND_SCHEMA = T.StructType(
    [
        T.StructField("customer_unique_id", T.StringType(), True),
        T.StructField("order_id", T.StringType(), True),
        T.StructField("last_purchase", T.TimestampNTZType(), True),
        T.StructField("spend", T.DecimalType(20, 2), True),
    ]
)
RFM_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("customer_unique_id", T.StringType(), True),
        T.StructField("last_purchase", T.TimestampNTZType(), True),
        T.StructField("recency_days", T.IntegerType(), True),
        T.StructField("frequency", T.LongType(), True),
        T.StructField("monetary", T.DecimalType(20, 2), True),
    ]
)


def merge_order_spend(stored: DataFrame, paid_batch: DataFrame) -> DataFrame:
    """Per (person, order): payment total and purchase time, adding the batch's rows."""
    batch = paid_batch.groupBy("customer_unique_id", "order_id").agg(
        F.max("order_purchase_timestamp").alias("_ts"), F.sum("payment_value").alias("_spend")
    )
    s, b = stored.alias("s"), batch.alias("b")
    cond = F.col("s.customer_unique_id").eqNullSafe(F.col("b.customer_unique_id")) & (
        F.col("s.order_id") == F.col("b.order_id")
    )
    in_batch = F.col("b.order_id").isNotNull()
    return s.join(b, cond, "full_outer").select(
        F.when(in_batch, F.col("b.customer_unique_id")).otherwise(F.col("s.customer_unique_id")).alias("customer_unique_id"),
        F.coalesce(F.col("b.order_id"), F.col("s.order_id")).alias("order_id"),
        F.greatest(F.col("s.last_purchase"), F.col("b._ts")).alias("last_purchase"),
        (F.coalesce(F.col("s.spend"), F.lit(0)) + F.coalesce(F.col("b._spend"), F.lit(0))).cast("decimal(20,2)").alias("spend"),
    )


def people_metrics(order_spend: DataFrame, as_of: str = AS_OF) -> DataFrame:
    return order_spend.groupBy("customer_unique_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("spend").cast("decimal(20,2)").alias("monetary"),
    ).select(
        "customer_unique_id",
        "last_purchase",
        facts.days_between(F.lit(as_of).cast("date"), F.col("last_purchase")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def run_rfm_metrics(
    payments: DataFrame,
    tables: ShopTables,
    state_path: str,
    result_path: str,
    checkpoint: str,
    as_of: str = AS_OF,
    once: bool = True,
) -> VersionedTable:
    """Per-person recency, frequency and monetary value, kept current as payments arrive.

    Each arriving payment row joins its delivered order and the customers rows
    of that account (complete tables). Distinct orders per person need to
    know which orders were seen before, so the state is one row per (person,
    order) with its running total; the person table is rebuilt from it after
    each batch.
    """
    spark = payments.sparkSession
    state = VersionedTable(spark, state_path, ORDER_SPEND_SCHEMA)
    result = VersionedTable(spark, result_path, RFM_METRICS_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        key = str(batch_id)
        if key not in state.merged_batches():
            paid = facts.customer_payments(tables.replace(order_payments=batch))
            state.commit(merge_order_spend(state.read_or_empty(), paid), key)
        if key not in result.merged_batches():
            result.commit(people_metrics(state.read_or_empty(), as_of), key)

    result.query = _run(payments.writeStream.foreachBatch(write_batch), checkpoint, once)
    return result

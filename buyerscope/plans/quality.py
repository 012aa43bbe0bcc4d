"""Data-quality jobs for the declared keys and join links.

The raw files carry no constraints: keys repeat, some are NULL and some
children point at missing parents. These jobs measure that, and
:func:`quarantine_key_violations` splits each table into clean rows (one per
key) and quarantined rows, so downstream joins stop inflating.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql import functions as F

from buyerscope.sources.schemas import PRIMARY_KEYS, REFERENCES
from buyerscope.sources.tables import ShopTables, write_table


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _key_report(df: DataFrame, name: str, key: tuple[str, ...]) -> DataFrame:
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_null", _any_null(key))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(~F.col("_null") & (F.col("_rows") > 1), 1)).alias("duplicate_keys"),
    )


def key_violations(t: ShopTables) -> DataFrame:
    """Per table: rows with a NULL key part, and distinct keys found on more than one row.

    Six rows always; a table without violations shows 0 and 0.
    """
    reports = [_key_report(t.table(name), name, key) for name, key in PRIMARY_KEYS.items()]
    return reduce(DataFrame.unionByName, reports)


def _key_violations_sql() -> str:
    parts = []
    for name, key in PRIMARY_KEYS.items():
        cols = ", ".join(key)
        null_test = " OR ".join(f"{c} IS NULL" for c in key)
        parts.append(
            f"SELECT '{name}' AS table_name, "
            f"CAST(coalesce(sum(CASE WHEN is_null THEN n END), 0) AS BIGINT) AS null_keys, "
            f"count(CASE WHEN NOT is_null AND n > 1 THEN 1 END) AS duplicate_keys "
            f"FROM (SELECT {cols}, count(*) AS n, bool_or({null_test}) AS is_null FROM {name} GROUP BY {cols})"
        )
    return "\nUNION ALL\n".join(parts)


KEY_VIOLATIONS_SQL = _key_violations_sql()


def orphan_orders(t: ShopTables) -> DataFrame:
    """Orders whose non-NULL account is missing from customers (each order row as often as it occurs)."""
    orders = t.shop_orders.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    return orders.join(t.customers.select("customer_id"), "customer_id", "left_anti").select("order_id", "customer_id")


ORPHAN_ORDERS_SQL = """
SELECT o.order_id, o.customer_id FROM shop_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
"""


def referential_gaps(t: ShopTables) -> DataFrame:
    """Per join link: child rows, NULL references and references to a missing parent."""
    reports = []
    for child, col, parent, parent_col in REFERENCES:
        refs = t.table(child).select(F.col(col).alias("_ref"))
        parents = t.table(parent).select(F.col(parent_col).alias("_ref"))
        orphans = refs.filter(F.col("_ref").isNotNull()).join(parents, "_ref", "left_anti").agg(F.count(F.lit(1)))
        counts = refs.agg(
            F.count(F.lit(1)).alias("child_rows"),
            F.count(F.when(F.col("_ref").isNull(), 1)).alias("null_refs"),
        )
        reports.append(
            counts.select(
                F.lit(f"{child}.{col}").alias("link"), "child_rows", "null_refs", orphans.scalar().alias("orphan_rows")
            )
        )
    return reduce(DataFrame.unionByName, reports)


def _referential_gaps_sql() -> str:
    parts = []
    for child, col, parent, parent_col in REFERENCES:
        parts.append(
            f"SELECT '{child}.{col}' AS link, count(*) AS child_rows, "
            f"count(CASE WHEN x.{col} IS NULL THEN 1 END) AS null_refs, "
            f"count(CASE WHEN x.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{parent_col} = x.{col}) THEN 1 END) AS orphan_rows "
            f"FROM {child} x"
        )
    return "\nUNION ALL\n".join(parts)


REFERENTIAL_GAPS_SQL = _referential_gaps_sql()


def _key_text(key: tuple[str, ...]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key])


def _same_key(key: tuple[str, ...]) -> Column:
    """Whether a row has the key that the columns ``_key_...`` hold; NULL equals NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in key])


def _renamed(key: tuple[str, ...]) -> list[Column]:
    return [F.col(c).alias(f"_key_{c}") for c in key]


def classify_keys(df: DataFrame, key: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Distinct row versions with their counts, and a report per key, of repeated and NULL keys.

    Reasons: 'null_key' (a key part is NULL), 'conflicting_rows' (two or more
    different row versions) and 'repeated_rows' (one version, repeated exactly).
    Keys are counted first, so only the rows of such keys are compared in full.
    """
    suspect = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).filter(_any_null(key) | (F.col("_rows") > 1))
    compared = df.join(suspect.select(*_renamed(key)), _same_key(key), "left_semi")
    versions = compared.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(*key).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    reason = (
        F.when(_any_null(key), F.lit("null_key"))
        .when(F.col("versions") > 1, F.lit("conflicting_rows"))
        .otherwise(F.lit("repeated_rows"))
    )
    return versions, per_key.withColumn("reason", reason)


QUARANTINE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("key_text", T.StringType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("versions", T.LongType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)


def _report_rows(per_key: DataFrame, name: str, key: tuple[str, ...]) -> DataFrame:
    return per_key.select(
        F.lit(name).alias("table_name"),
        _key_text(key).alias("key_text"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("versions").cast("bigint").alias("versions"),
        "reason",
    )


def key_quarantine_report(t: ShopTables) -> DataFrame:
    """One row per quarantined key and per exactly repeated key, for all six tables."""
    reports = [_report_rows(classify_keys(t.table(name), key)[1], name, key) for name, key in PRIMARY_KEYS.items()]
    return reduce(DataFrame.unionByName, reports)


def _quarantine_table(t: ShopTables, name: str, key: tuple[str, ...], target: str) -> None:
    df = t.table(name)
    versions, per_key = classify_keys(df, key)
    versions = versions.persist(StorageLevel.MEMORY_AND_DISK)
    per_key = per_key.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        keys = per_key.select(*_renamed(key), "reason")
        repeated = keys.filter(F.col("reason") == "repeated_rows")
        bad = keys.filter(F.col("reason") != "repeated_rows")
        once = df.join(keys, _same_key(key), "left_anti")
        clean = once.unionByName(versions.join(repeated, _same_key(key), "left_semi").select(*df.columns))
        quarantined = df.join(bad, _same_key(key), "inner").select(*df.columns, F.lit(name).alias("table_name"), "reason")
        write_table(clean, f"{target}/clean/{name}")
        write_table(quarantined, f"{target}/quarantine/{name}")
        write_table(_report_rows(per_key, name, key).drop("table_name"), f"{target}/report/table_name={name}")
    finally:
        per_key.unpersist()
        versions.unpersist()


def quarantine_key_violations(t: ShopTables, target: str, parallelism: int = 3) -> DataFrame:
    """Split each keyed table into clean and quarantined rows and report the quarantined keys.

    Writes under ``target``: ``clean/<table>`` with one row per good key (exact
    repeats collapsed), ``quarantine/<table>`` with every row of a quarantined
    key plus its table and reason, and ``report`` with one row per quarantined
    or repeated key. Clean rows, collapsed repeats and quarantined rows
    account for every input row. Reruns overwrite.

    The per-key classification feeds three writes, so it is persisted for
    the duration of one table's writes (a lost block is recomputed from its
    lineage) and released afterwards. Up to ``parallelism`` tables are
    processed at once as concurrent Spark jobs, so the small tables' stages
    share the cluster instead of queueing behind each other.
    """
    spark = t.spark
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(lambda item: _quarantine_table(t, item[0], item[1], target), PRIMARY_KEYS.items()))
    report = spark.read.schema(QUARANTINE_REPORT_SCHEMA).parquet(f"{target}/report")
    return report.select(*QUARANTINE_REPORT_SCHEMA.fieldNames())


def _quarantine_sql() -> str:
    parts = []
    for name, key in PRIMARY_KEYS.items():
        cols = ", ".join(key)
        key_text = " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in key)
        null_test = " OR ".join(f"{c} IS NULL" for c in key)
        parts.append(
            f"SELECT '{name}' AS table_name, {key_text} AS key_text, CAST(sum(n) AS BIGINT) AS rows, "
            f"count(*) AS versions, CASE WHEN bool_or({null_test}) THEN 'null_key' "
            f"WHEN count(*) > 1 THEN 'conflicting_rows' ELSE 'repeated_rows' END AS reason "
            f"FROM (SELECT *, count(*) AS n FROM {name} GROUP BY ALL) v GROUP BY {cols} "
            f"HAVING bool_or({null_test}) OR count(*) > 1 OR sum(n) > 1"
        )
    return "\nUNION ALL\n".join(parts)


QUARANTINE_KEY_VIOLATIONS_SQL = _quarantine_sql()

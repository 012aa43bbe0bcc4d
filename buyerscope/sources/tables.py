"""Reading and writing the six marketplace tables.

``load_tables`` returns a :class:`ShopTables` bundle of lazy DataFrames read
with the declared schemas. Filters and projections written by the analyses
reach the Parquet scans (pushed filters, pruned read schema), so loading the
bundle costs nothing until an action runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from buyerscope.sources.schemas import SCHEMAS

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


@dataclass(frozen=True)
class ShopTables:
    """The six tables of one marketplace snapshot."""

    customers: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    products: DataFrame
    #: Shared results of these tables that are stored already, by name; analyses take them from here.
    stored: dict[str, DataFrame] = field(default_factory=dict, compare=False)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in TABLE_NAMES]

    def replace(self, **frames: DataFrame) -> "ShopTables":
        current = dict(self.items())
        current.update(frames)
        return ShopTables(**current)

    @property
    def spark(self) -> SparkSession:
        return self.customers.sparkSession


def table_path(source: str, name: str, suffix: str = ".parquet") -> str:
    """Location of table ``name`` under ``source`` (one file or folder per table)."""
    return f"{source.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema.

    The schema is given to the reader, never inferred. Columns are selected in
    declared order so a file with extra or reordered columns still yields the
    declared shape.
    """
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path).select(*schema.fieldNames())


def load_tables(spark: SparkSession, source: str, fmt: str = "parquet") -> ShopTables:
    """Read all six tables from ``source``/<name>.parquet with declared schemas."""
    suffix = "" if fmt != "parquet" else ".parquet"
    return ShopTables(
        **{name: read_table(spark, table_path(source, name, suffix), name, fmt) for name in TABLE_NAMES}
    )


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a typed table as Parquet. ``overwrite`` makes reruns replace, never append."""
    df.write.mode(mode).parquet(path)


def load_typed_table(spark: SparkSession, source: str, name: str, target: str) -> DataFrame:
    """Read raw table ``name`` from ``source`` with its declared schema, write it
    to ``target`` as a typed Parquet table and return the written table.

    Values pass unchanged: no trimming, recoding, padding or de-duplication.
    """
    raw = read_table(spark, table_path(source, name), name)
    write_table(raw, target)
    return spark.read.schema(SCHEMAS[name]).parquet(target)


def create_tables(spark: SparkSession, database: str) -> list[str]:
    """Create ``database`` and the six empty typed tables in the catalog if absent.

    Re-running is harmless: existing tables are left as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    created = []
    for name, schema in SCHEMAS.items():
        qualified = f"`{database}`.`{name}`"
        spark.createDataFrame([], schema).write.mode("ignore").format("parquet").saveAsTable(qualified)
        created.append(f"{database}.{name}")
    return created

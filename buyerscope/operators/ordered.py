"""Global order statistics without a single-partition window.

``F.ntile(n).over(Window.orderBy(...))`` and a running ``SUM`` over a global
order are exact but move every row through one task. Here Spark sorts the rows
over all tasks. Each task's share is a range of the order, so the number or the
sum of rows in the shares before it (one value for each task) says where it
begins. The sorted table is checkpointed, which keeps the shares the same when
a task has to run again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.session import ensure_checkpointing

# monotonically_increasing_id numbers rows from 0 in each partition, above the partition's own number.
_PARTITION_BITS = 33


@dataclass(frozen=True)
class SortKey:
    """One column of a sort order."""

    column: str
    descending: bool = False
    nulls_first: bool | None = None  # None: Spark's default (first asc, last desc)

    @property
    def nulls_go_first(self) -> bool:
        return (not self.descending) if self.nulls_first is None else self.nulls_first

    def order(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_go_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_go_first else c.asc_nulls_last()


def asc(column: str, nulls_first: bool = True) -> SortKey:
    return SortKey(column, False, nulls_first)


def desc(column: str, nulls_first: bool = False) -> SortKey:
    return SortKey(column, True, nulls_first)


def _orders(keys: Sequence[SortKey]) -> list[Column]:
    return [k.order() for k in keys]


def _after(key: SortKey, col: Column, value) -> Column:
    """``col`` sorts strictly after the literal ``value`` under ``key``."""
    if value is None:
        # Only non-NULL values follow a NULL that sorts first.
        return col.isNotNull() if key.nulls_go_first else F.lit(False)
    beyond = col < value if key.descending else col > value
    if key.nulls_go_first:
        return col.isNotNull() & beyond
    return col.isNull() | beyond


def _same(col: Column, value) -> Column:
    return col.isNull() if value is None else (col.isNotNull() & (col == value))


def _after_split(keys: Sequence[SortKey], types: dict, split: Sequence) -> Column:
    """The row's whole key sorts strictly after the split key (lexicographic)."""
    expr = None
    for key, value in reversed(list(zip(keys, split))):
        col = F.col(key.column)
        lit = None if value is None else F.lit(value).cast(types[key.column])
        after = F.coalesce(_after(key, col, lit), F.lit(False))
        expr = after if expr is None else after | (F.coalesce(_same(col, lit), F.lit(False)) & expr)
    return expr


# ---------------------------------------------------------------- operators


def _stored(df: DataFrame) -> DataFrame:
    ensure_checkpointing(df.sparkSession)
    return df.checkpoint(eager=True)


def number_rows(df: DataFrame, keys: Sequence[SortKey], number_col: str) -> DataFrame:
    """The stored rows of ``df`` with their position, from 0, in the order ``keys``.

    A neighbour in the order is the row whose number differs by one, so it is found by
    an equi-join on unique values, however many rows share a key.
    """
    ordered = _stored(df.orderBy(*_orders(keys)).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", _PARTITION_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    prior = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task of the sort.
    offsets = F.broadcast(sizes.select("_part", F.coalesce(F.sum("_size").over(prior), F.lit(0)).alias("_offset")))
    within = F.col("_id") - F.shiftleft("_part", _PARTITION_BITS)
    return ordered.withColumn("_part", part).join(offsets, "_part").withColumn(number_col, F.col("_offset") + within).drop("_id", "_part", "_offset")


def group_percentiles(df: DataFrame, keys: Sequence[str], value_col: str, percents: dict[str, int]) -> DataFrame:
    """Per group its row count ``n`` and exact percentiles of ``value_col``, which has no NULLs.

    ``percents`` maps output columns to whole percents. A percentile is the smallest value
    that at least so many percent of the group's rows don't exceed. One sort over all tasks
    finds them for groups of any size.
    """
    rows = number_rows(df.select(*keys, value_col), [*map(asc, keys), asc(value_col)], "_row")
    found = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("_first"))
    for column, percent in percents.items():
        # The number of the row that holds it: ceil(n * percent / 100) rows from the group's first.
        at = F.col("_first") + F.floor((F.col("n") * percent + 99) / 100) - 1
        found = found.withColumn("_at", at).join(rows.select(F.col("_row").alias("_at"), F.col(value_col).alias(column)), "_at")
    return found.drop("_at", "_first")


def tile_ends(df: DataFrame, keys: Sequence[SortKey], n: int) -> list[tuple]:
    """Sort keys of the last row of each of the first n - 1 equal-count tiles.

    The first ``rows mod n`` tiles are one row larger, as with NTILE.
    """
    names = [k.column for k in keys]
    ordered = _stored(df.select(*names).orderBy(*_orders(keys)).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", _PARTITION_BITS).alias("part")
    shares = ordered.groupBy(part).agg(F.count(F.lit(1)).alias("rows")).orderBy("part").collect()
    before = [0, *accumulate(r["rows"] for r in shares)]
    size, larger = divmod(before[-1], n)
    wanted = []
    for position in sorted({j * size + min(j, larger) for j in range(1, n)} - {0}):
        share = next(i for i, start in enumerate(before[1:]) if position <= start)
        wanted.append((shares[share]["part"] << _PARTITION_BITS) + position - before[share] - 1)
    rows = ordered.filter(F.col("_id").isin(wanted)).orderBy("_id").collect() if wanted else []
    return [tuple(r[name] for name in names) for r in rows]


def quantile_tiles(df: DataFrame, keys: Sequence[SortKey], tile_col: str, n: int = 5) -> DataFrame:
    """Add ``tile_col``: exact equal-count tiles 1..n over the order ``keys``.

    Same result as ``NTILE(n) OVER (ORDER BY keys)``. The keys must identify a
    row (end them with a unique column). The tile of a row is the number of tile
    ends that it follows, so adding it needs no shuffle.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    tile = F.lit(1)
    for end in tile_ends(df, keys, n):
        tile = tile + _after_split(keys, types, end).cast("int")
    return df.withColumn(tile_col, tile)


def descending_running_share(df: DataFrame, value_col: str, running_col: str, total_col: str) -> DataFrame:
    """Add the sum of ``value_col`` over all rows whose value is >= this row's
    (ties share one result, as a ``RANGE`` frame) and the grand total.

    Rows are first collapsed to one row per distinct value, so a value shared
    by many rows never lands on one task; the running sum then runs over
    distinct values only and is joined back on the value.
    """
    df = _stored(df)
    order = desc(value_col, nulls_first=False).order()
    per_value = df.groupBy(value_col).agg(F.sum(value_col).alias("_value_sum"))
    ordered = _stored(per_value.orderBy(order).withColumn("_part", F.spark_partition_id()))
    sums = ordered.groupBy("_part").agg(F.sum("_value_sum").alias("_part_sum"))
    prior = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_part_sum").over(prior), F.lit(0).cast("decimal(38,2)")).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row for each task of the sort.
    running = ordered.join(F.broadcast(offsets), "_part").select(
        value_col, (F.col("_offset") + F.sum("_value_sum").over(within)).alias(running_col)
    )
    # The grand total is a scalar subquery: one row, computed once.
    total = df.agg(F.sum(value_col)).scalar()
    # NULL values never equal anything, so they join with a null-safe equality.
    joined = df.join(running, df[value_col].eqNullSafe(running[value_col]), "left").drop(running[value_col])
    return joined.withColumn(total_col, total)

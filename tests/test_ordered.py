"""The distributed tiles and running share equal Spark's native global windows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from buyerscope.operators import ordered as O
from shop_cases import rows_of


@pytest.fixture(scope="module")
def tied(spark):
    # Heavy ties and NULLs: 1,003 rows with values 0..6 and every fifth value NULL.
    rows = [(i, None if i % 5 == 0 else i % 7, f"k{i:05d}") for i in range(1003)]
    return spark.createDataFrame(rows, "id int, v int, k string")


@pytest.mark.parametrize(
    "keys",
    [
        [O.asc("v"), O.asc("k")],
        [O.desc("v"), O.asc("k")],
        [O.desc("v", nulls_first=True), O.desc("k")],
        [O.asc("v", nulls_first=False), O.asc("id")],
    ],
)
def test_tiles_match_native(tied, keys):
    native = tied.withColumn("t", F.ntile(5).over(Window.orderBy(*[k.order() for k in keys])))
    spread = O.quantile_tiles(tied.repartition(7), keys, "t", 5)
    assert rows_of(native) == rows_of(spread)
    sizes = sorted(r["count"] for r in spread.groupBy("t").count().collect())
    assert sizes[-1] - sizes[0] <= 1


def test_tiles_on_fewer_rows_than_tiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "v int")
    got = O.quantile_tiles(df, [O.asc("v")], "t", 5)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1), (2, 2), (3, 3)]


def test_running_share_matches_native(tied):
    values = tied.select("k", F.coalesce("v", F.lit(0)).cast("decimal(20,2)").alias("v"))
    so_far = Window.orderBy(F.desc("v")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    native = values.withColumn("run", F.sum("v").over(so_far)).withColumn("all", F.sum("v").over(Window.partitionBy()))
    spread = O.descending_running_share(values, "v", "run", "all")
    assert rows_of(native) == rows_of(spread)

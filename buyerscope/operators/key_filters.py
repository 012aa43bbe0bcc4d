"""Drop rows that a join can't match before they are shuffled.

The keys of the smaller side set bits in a bit map of fixed size, which every
task of the larger side gets. A row whose bit is not set has no partner. A row
whose bit is set may have one, so the join itself still decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in the map, a power of two, in words of 64. With two million keys 6 % of other rows pass.
BITS = 1 << 25


def _word(key: str) -> Column:
    return F.shiftright(F.xxhash64(key).bitwiseAND(F.lit(BITS - 1)), 6)


def _bit(key: str) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(key).bitwiseAND(F.lit(63)).cast("int"))


def mark_likely(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Add ``_likely``: false only if the row's ``key`` is not among those of ``wanted``. NULL is a key."""
    bits = wanted.groupBy(_word(key).alias("_word")).agg(F.bit_or(_bit(key)).alias("_bits"))
    marked = rows.withColumn("_word", _word(key)).join(F.broadcast(bits), "_word", "left")
    likely = F.coalesce(F.col("_bits").bitwiseAND(_bit(key)) != 0, F.lit(False))
    return marked.withColumn("_likely", likely).drop("_word", "_bits")


def likely_rows(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` may be among those of ``wanted``."""
    return mark_likely(rows, key, wanted).where("_likely").drop("_likely")

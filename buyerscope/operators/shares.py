"""Shares of a column total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.functions import numeric as N


def with_share_of_total(df: DataFrame, value_col: str, out_col: str, places: int = 2) -> DataFrame:
    """Add ``out_col`` = 100 * value / column total, rounded half away from zero.

    The total is a scalar subquery (a one-row aggregate with partial sums per
    task, computed once), not a window over all rows, so no task has to see
    every group. Adaptive execution reuses the shuffle of ``df`` for both.
    """
    total = df.agg(F.sum(value_col)).scalar()
    return df.withColumn(out_col, N.percent(F.col(value_col), total, places))

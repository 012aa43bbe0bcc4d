"""Reports of the first rows of an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def first_rows(df: DataFrame, limit: int | None, *order: Column) -> DataFrame:
    """The first ``limit`` rows, in order; without a limit all rows, which are not sorted."""
    return df if limit is None else df.orderBy(*order).limit(limit)

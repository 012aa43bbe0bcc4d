"""Earliest events per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_events(df: DataFrame, key: str, ts: str) -> DataFrame:
    """All rows at each key's earliest time; ties are kept.

    Rows with a NULL key or NULL time never match. The per-key minimum is a
    partial aggregate (a hot key costs one row per task before the shuffle),
    and the rows are then matched to it with an equi-join on (key, time),
    which adaptive execution can split when one key holds many rows.
    """
    valid = df.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
    firsts = valid.groupBy(key).agg(F.min(ts).alias(ts))
    return valid.join(firsts, [key, ts], "left_semi").select(*df.columns)

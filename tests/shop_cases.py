"""Helpers of the shop tests: small table bundles and a DuckDB reference runner."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from buyerscope.sources.schemas import SCHEMAS
from buyerscope.sources.tables import ShopTables


def make_tables(spark, **rows) -> ShopTables:
    """A bundle from lists of row tuples per table; missing tables are empty."""
    return ShopTables(**{name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS})


def ts(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour)


def order(oid, cid, status="delivered", bought=None, delivered=None, estimated=None):
    return (oid, cid, status, bought, None, None, delivered, estimated)


def pay(oid, seq, value, kind="credit_card", inst=1):
    return (oid, seq, kind, inst, decimal.Decimal(value))


def account(cid, person, city="sao paulo", state="SP"):
    return (cid, person, "01000", city, state)


def review(rid, oid, score):
    return (rid, oid, score, None, None, ts("2018-02-01", 0), ts("2018-02-02"))


def duck_for(t: ShopTables):
    """A DuckDB connection with each table of ``t`` registered under its name."""
    con = duckdb.connect()
    for name, df in t.items():
        pdf = df.toPandas()
        con.register(f"_{name}", pdf)
        casts = []
        for field in SCHEMAS[name].fields:
            kind = field.dataType.simpleString()
            sql_type = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}.get(kind, kind.upper())
            casts.append(f"CAST({field.name} AS {sql_type}) AS {field.name}")
        con.execute(f"CREATE VIEW {name} AS SELECT {', '.join(casts)} FROM _{name}")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _order_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_order_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_order_key)


def assert_same(df, con, sql: str) -> None:
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    assert rows_of(df) == expected


def duck_for_folder(folder: str):
    """A DuckDB connection with views over the Parquet files in ``folder``."""
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con

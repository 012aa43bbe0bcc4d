"""Shares of a column total, checked against plain Python arithmetic."""

from __future__ import annotations

import contextlib
import io
from decimal import ROUND_HALF_UP, Decimal

from buyerscope.operators.shares import with_share_of_total


def _expected(values: list[int | None]) -> list[tuple]:
    present = [v for v in values if v is not None]
    total = sum(present) if present else None
    out = []
    for v in values:
        if v is None or not total:
            out.append((v, None))
        else:
            pct = (Decimal(100 * v) / Decimal(total)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            out.append((v, float(pct)))
    return sorted(out, key=lambda r: (r[0] is None, r[0] or 0))


def _shares(spark, values: list[int | None]) -> list[tuple]:
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    rows = with_share_of_total(df, "n", "pct").collect()
    got = [(r["n"], None if r["pct"] is None else float(r["pct"])) for r in rows]
    return sorted(got, key=lambda r: (r[0] is None, r[0] or 0))


def test_shares_match_python_with_nulls_and_repeats(spark):
    # Repeated values, a NULL and a zero; 1/3 and 2/3 round half away from zero.
    values = [1, 2, 2, None, 0, 7, 7, 7, 3]
    assert _shares(spark, values) == _expected(values)


def test_zero_total_gives_no_share(spark):
    assert _shares(spark, [0, 0, None]) == [(0, None), (0, None), (None, None)]


def test_empty_input_stays_empty(spark):
    assert _shares(spark, []) == []


def test_total_is_a_subquery_not_a_join(spark):
    df = spark.createDataFrame([(1,), (3,)], "n bigint")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        with_share_of_total(df, "n", "pct").explain()
    plan = buf.getvalue()
    assert "Subquery" in plan
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan

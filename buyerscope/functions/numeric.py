"""Exact rounding helpers.

Reports round half away from zero. Spark's ``round`` on a decimal does exactly
that, so every rounded mean or ratio here is computed as a decimal quotient
with at least 18 fractional digits and rounded once. ``avg`` of a
``decimal(10,2)`` is not used for rounded outputs: it is already rounded to six
places, and rounding that again can be a cent off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quotient of two decimal(20,2) values keeps 18 fractional digits, far below
# any half-way boundary of a rounded result for divisors under 10^15.
_WIDE = "decimal(20,2)"


def half_up(value: Column, places: int) -> Column:
    """Round half away from zero and return a double."""
    return F.round(value, places).cast("double")


def money(total: Column) -> Column:
    """A decimal sum rounded to cents, as a double."""
    return half_up(total, 2)


def ratio(numerator: Column, denominator: Column, places: int, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half away from zero; NULL on a zero divisor.

    Both sides may be integers or decimals with at most two places.
    """
    num = numerator.cast(_WIDE)
    if scale != 1:
        num = (num * F.lit(scale)).cast(_WIDE)
    den = F.nullif(denominator.cast(_WIDE), F.lit(0).cast(_WIDE))
    return half_up(num / den, places)


def mean(total: Column, count: Column, places: int) -> Column:
    """Exact mean ``total / count`` rounded half away from zero; NULL when count is 0."""
    return ratio(total, count, places)


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    return ratio(part, whole, places, scale=100)


def exact_mean_of(col: str | Column, places: int) -> Column:
    """Aggregate: exact mean of the non-NULL values of ``col``, rounded."""
    c = F.col(col) if isinstance(col, str) else col
    return mean(F.sum(c), F.count(c), places)

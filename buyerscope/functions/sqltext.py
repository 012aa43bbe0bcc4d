"""SQL text fragments for the DuckDB reference queries used in tests.

DuckDB's decimal division returns a double, which rounds some halves the wrong
way (23/40 becomes 0.57). The fragments here round half away from zero with
integer arithmetic on HUGEINT values instead.
"""

from __future__ import annotations


def half_up_div(num: str, den: str, places: int) -> str:
    """SQL for round(num / den, places) half away from zero, as DOUBLE; NULL when den = 0.

    ``num`` and ``den`` must be integer-valued SQL expressions.
    """
    scale = 10**places
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL WHEN {n} < 0 "
        f"THEN -((2 * {scale} * (-{n}) + {d}) // (2 * {d})) "
        f"ELSE (2 * {scale} * {n} + {d}) // (2 * {d}) END) / {float(scale)}"
    )


def cents(expr: str) -> str:
    """Integer cents of a decimal(…,2) SQL expression."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def money_mean(total: str, count: str) -> str:
    """Mean of a money total over ``count`` rows, rounded to whole cents."""
    return f"({half_up_div(cents(total), count, 0)}) / 100.0"


def money(total: str) -> str:
    return f"CAST(({total}) AS DOUBLE)"


def pct(part: str, whole: str) -> str:
    return half_up_div(f"100 * CAST({part} AS HUGEINT)", whole, 2)


def int_mean(total: str, count: str, places: int) -> str:
    return half_up_div(total, count, places)


# Typed city and state names, folded.
CITY_KEY = r"regexp_replace(strip_accents(lower(regexp_replace(customer_city, '^\s+|\s+$', '', 'g'))), '\s+', ' ', 'g')"
STATE_KEY = r"upper(regexp_replace(customer_state, '^\s+|\s+$', '', 'g'))"

# Paid rows: payment rows of delivered orders joined to the customers rows of
# the order's account (repeated rows multiply).
PAID_ROWS_CTE = """paid AS (
    SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
           c.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
           o.order_purchase_timestamp
    FROM order_payments p
    JOIN shop_orders o ON o.order_id = p.order_id
    JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'
)"""

# Delivered orders joined to the customers rows of their account.
CUSTOMER_ORDERS_CTE = """co AS (
    SELECT o.order_id, c.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
           o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date
    FROM shop_orders o
    JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'
)"""

"""Rule-based labels: the first matching rule names the row.

Labels are output data and must match exactly; three contain an en dash
(U+2013). Rules compile to one chained ``CASE WHEN`` expression, so labelling
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[Column, str]


def label_by_rules(rules: Sequence[Rule], default: str | None) -> Column:
    """Label of the first rule whose condition holds; ``default`` otherwise.

    A condition that evaluates to NULL does not match, so NULL inputs fall
    through to ``default``.
    """
    expr = None
    for condition, label in rules:
        expr = F.when(condition, F.lit(label)) if expr is None else expr.when(condition, F.lit(label))
    fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def threshold_label(value: Column, bands: Sequence[tuple[str, float | int, str]], default: str) -> Column:
    """Label ``value`` by ordered bands of (comparison, bound, label).

    Comparisons are ``">="``, ``"<="``, ``">"``, ``"<"`` or ``"=="``.
    """
    ops = {
        ">=": lambda c, b: c >= b,
        "<=": lambda c, b: c <= b,
        ">": lambda c, b: c > b,
        "<": lambda c, b: c < b,
        "==": lambda c, b: c == b,
    }
    return label_by_rules([(ops[op](value, F.lit(bound)), label) for op, bound, label in bands], default)


# RFM segment rules, first match wins, written as (r, f, m) conditions where
# each condition is (comparison, bound) or None for "any score":
RFM_SEGMENT_RULES: tuple[tuple[tuple | None, tuple | None, tuple | None, str], ...] = (
    ((">=", 4), (">=", 4), (">=", 4), "Champions"),
    ((">=", 3), (">=", 3), (">=", 3), "Loyal Customers"),
    ((">=", 4), ("<=", 2), None, "New Customers"),
    ((">=", 3), (">=", 2), (">=", 3), "Potential Loyalists"),
    (("<=", 2), (">=", 3), (">=", 3), "At Risk"),
    (("<=", 2), (">=", 4), (">=", 4), "Cannot Lose Them"),
    (("<=", 2), ("<=", 2), ("<=", 2), "Lost / Hibernating"),
)
RFM_DEFAULT_SEGMENT = "Needs Attention"


def rfm_segment(r: Column, f: Column, m: Column, rules=RFM_SEGMENT_RULES, default: str = RFM_DEFAULT_SEGMENT) -> Column:
    """Named RFM segment from three 1-5 scores.

    'Cannot Lose Them' is listed after 'At Risk', which already covers it, so
    with the default rules it never occurs.
    """
    compiled = []
    for r_cond, f_cond, m_cond, label in rules:
        cond = F.lit(True)
        for score, spec in ((r, r_cond), (f, f_cond), (m, m_cond)):
            if spec is None:
                continue
            op, bound = spec
            cond = cond & (score >= bound if op == ">=" else score <= bound)
        compiled.append((cond, label))
    return label_by_rules(compiled, default)


def rfm_cell(r: Column, f: Column, m: Column) -> Column:
    """The three score digits as one string, e.g. '543'."""
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))


# Spend band of a state's mean payment: >= high 'High Value', >= mid 'Mid Value'.
SPEND_SEGMENT_LABELS = ("High Value", "Mid Value", "Low Value")

# Buyer type by delivered orders: 1, 2 to 3, 4 or more.
BUYER_TYPE_LABELS = ("One-Time Buyer", "Occasional Buyer", "Frequent Buyer (4+)")

# Loyalty tier by an account's total spend: >= 1000, >= 500, >= 200, else.
LOYALTY_TIERS = ((1000, "Platinum"), (500, "Gold"), (200, "Silver"))
LOYALTY_DEFAULT_TIER = "Bronze"

# Delivery delay band in days late: <= 0, <= 3, <= 7, else (NULL included).
DELIVERY_STATUS_BANDS = (
    (0, "On Time / Early"),
    (3, "Slightly Late (1–3 days)"),
    (7, "Late (4–7 days)"),
)
DELIVERY_STATUS_DEFAULT = "Very Late (7+ days)"

# Revenue band by rounded cumulative share of revenue: <= 20, <= 50, else.
REVENUE_BANDS = ((20, "Top 20% – High Value"), (50, "Mid Tier"))
REVENUE_BAND_DEFAULT = "Long Tail"


def spend_segment(mean_value: Column, high: float = 300, mid: float = 150) -> Column:
    high_label, mid_label, low_label = SPEND_SEGMENT_LABELS
    return threshold_label(mean_value, [(">=", high, high_label), (">=", mid, mid_label)], low_label)


def buyer_type(order_count: Column) -> Column:
    one, occasional, frequent = BUYER_TYPE_LABELS
    return label_by_rules([(order_count == 1, one), (order_count.between(2, 3), occasional)], frequent)


def loyalty_tier(total_spend: Column) -> Column:
    return threshold_label(total_spend, [(">=", bound, label) for bound, label in LOYALTY_TIERS], LOYALTY_DEFAULT_TIER)


def delivery_status(delay_days: Column) -> Column:
    return threshold_label(delay_days, [("<=", bound, label) for bound, label in DELIVERY_STATUS_BANDS], DELIVERY_STATUS_DEFAULT)


def revenue_band(cumulative_pct: Column) -> Column:
    return threshold_label(cumulative_pct, [("<=", bound, label) for bound, label in REVENUE_BANDS], REVENUE_BAND_DEFAULT)

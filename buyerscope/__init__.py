"""PySpark analytics for understanding e-commerce buyers.

From tables of customer accounts, orders, order lines, payments, reviews and
products, the library computes recency / frequency / monetary scores, loyalty
tiers, churn risk, repeat-purchase and acquisition trends, revenue
concentration, review scores by delivery delay, and breakdowns by place,
payment method and product category, as composable DataFrame functions.
"""

__version__ = "0.1.0"

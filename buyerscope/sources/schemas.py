"""Declared schemas of the six marketplace tables.

Every reader uses these schemas; nothing is inferred from the files. Money is
``decimal(10,2)`` so sums and means stay exact, and times are wall-clock
timestamps without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", _S),
    ("customer_unique_id", _S),
    ("customer_zip_code", _S),
    ("customer_city", _S),
    ("customer_state", _S),
)

SHOP_ORDERS = _schema(
    ("order_id", _S),
    ("customer_id", _S),
    ("order_status", _S),
    ("order_purchase_timestamp", _TS),
    ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS),
    ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
)

ORDER_ITEMS = _schema(
    ("order_id", _S),
    ("order_item_id", _I),
    ("product_id", _S),
    ("seller_id", _S),
    ("shipping_limit_date", _TS),
    ("price", _MONEY),
    ("freight_value", _MONEY),
)

ORDER_PAYMENTS = _schema(
    ("order_id", _S),
    ("payment_sequential", _I),
    ("payment_type", _S),
    ("payment_installments", _I),
    ("payment_value", _MONEY),
)

ORDER_REVIEWS = _schema(
    ("review_id", _S),
    ("order_id", _S),
    ("review_score", _I),
    ("review_comment_title", _S),
    ("review_comment_message", _S),
    ("review_creation_date", _TS),
    ("review_answer_timestamp", _TS),
)

PRODUCTS = _schema(
    ("product_id", _S),
    ("product_category_name", _S),
    ("product_name_length", _I),
    ("product_description_length", _I),
    ("product_photos_qty", _I),
    ("product_weight_g", _I),
    ("product_length_cm", _I),
    ("product_height_cm", _I),
    ("product_width_cm", _I),
)

# Table name -> declared schema, in the order the tables are usually listed.
SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
}

# Declared primary keys. Only shop_orders.customer_id -> customers is a declared
# foreign key; the other links exist only as join conditions.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "products": ("product_id",),
}

# Join links the analyses use: (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
)

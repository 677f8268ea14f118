"""Declared column types of the marketplace tables.

Exports arrive as text; loading conforms each known column to its type.
Columns not listed stay text. Time columns are parsed strictly (see
``porchlight.functions.times``).
"""

from __future__ import annotations

TIME = "time"
INSTANT = "instant"

# Column types per table: "time" is a second-precision text time, "instant" an
# export timestamp that may carry fractional seconds; other values are Spark SQL types.
MARKET_TYPES: dict[str, dict[str, str]] = {
    "shop_orders": {
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
        "exported_at": INSTANT,
    },
    "order_lines": {"order_item_id": "int", "shipping_limit_date": TIME, "price": "double", "freight_value": "double"},
    "order_reviews": {"review_score": "int", "review_creation_date": TIME, "review_answer_timestamp": TIME},
    "order_payments": {"payment_sequential": "int", "payment_installments": "int", "payment_value": "double"},
    "products": {"product_description_length": "int", "product_photos_qty": "int", "product_weight_g": "bigint"},
    "zip_points": {"geolocation_lat": "double", "geolocation_lng": "double"},
}

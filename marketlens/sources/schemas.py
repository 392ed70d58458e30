"""Declared schemas of the raw marketplace tables.

Raw exports are read with these schemas rather than inferred ones: inference
would turn zip prefixes such as ``01037`` into numbers and cost an extra pass
over every file.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw table name -> DDL of its columns, in declared order.
RAW_TABLE_DDL: dict[str, str] = {
    "shop_orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz"
    ),
    "customers": (
        "customer_id string, customer_unique_id string, "
        "customer_zip_code_prefix string, customer_city string, customer_state string"
    ),
    "order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double"
    ),
    "order_payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value double"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score int, "
        "review_comment_title string, review_comment_message string, "
        "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"
    ),
    "sellers": (
        "seller_id string, seller_zip_code_prefix string, seller_city string, "
        "seller_state string"
    ),
    "products": (
        "product_id string, product_category_name string, "
        "product_name_lenght double, product_description_lenght double, "
        "product_photos_qty double, product_weight_g double, product_length_cm double, "
        "product_height_cm double, product_width_cm double"
    ),
    "category_translation": (
        "product_category_name string, product_category_name_english string"
    ),
    "geolocation": (
        "geolocation_zip_code_prefix string, geolocation_lat double, "
        "geolocation_lng double, geolocation_city string, geolocation_state string"
    ),
    "seller_location_history": (
        "seller_id string, seller_city string, seller_state string, effective_date date"
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_TABLE_DDL)


def raw_schema(name: str) -> StructType:
    """The declared StructType of one raw table."""
    return StructType.fromDDL(RAW_TABLE_DDL[name])

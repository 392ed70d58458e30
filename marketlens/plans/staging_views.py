"""The staged relations in SQL, for views that outlast a session.

A catalog keeps views as SQL text, so each relation of ``staging`` is stated
here once more over the loaded raw tables; tests hold both against each other.
``{raw}`` is the namespace of the raw tables.
"""

from __future__ import annotations

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _title_case(column: str) -> str:
    return (f"array_join(transform(split(lower({column}), '(?<=[ \\\\-/])'), "
            "w -> concat(upper(substring(w, 1, 1)), substring(w, 2))), '')")


def _trimmed(column: str) -> str:
    return f"nullif(trim(BOTH ' ' FROM {column}), '')"


STAGED_VIEWS_SQL = {
    "stg_orders": """
        SELECT order_id, customer_id, order_status, order_purchase_timestamp AS purchased_at, order_approved_at AS approved_at,
               order_delivered_carrier_date AS shipped_at, order_delivered_customer_date AS delivered_at,
               order_estimated_delivery_date AS estimated_delivery_at, order_status = 'delivered' AS is_delivered,
               order_status = 'canceled' AS is_canceled, order_delivered_customer_date IS NOT NULL AS has_delivery_date,
               datediff(to_date(order_delivered_customer_date), to_date(order_purchase_timestamp)) AS delivery_days,
               datediff(to_date(order_delivered_customer_date), to_date(order_estimated_delivery_date)) AS delay_days,
               to_date(order_purchase_timestamp) AS order_date
        FROM {raw}.shop_orders WHERE order_id IS NOT NULL""",
    "stg_order_items": """
        SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date AS shipping_limit_at, price, freight_value,
               CAST(CAST(price AS DECIMAL(24,6)) + CAST(freight_value AS DECIMAL(24,6)) AS DOUBLE) AS item_total
        FROM {raw}.order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL""",
    "stg_order_payments": """
        SELECT order_id, CAST(total AS DOUBLE) AS total_payment_value, max_installments,
               CASE WHEN NOT main.no_value THEN main.type END AS primary_payment_type, payment_row_count
        FROM (SELECT order_id, sum(CAST(payment_value AS DECIMAL(24,6))) AS total, max(payment_installments) AS max_installments,
                     min(named_struct('no_value', payment_value IS NULL, 'value', -payment_value,
                                      'no_number', payment_sequential IS NULL, 'number', payment_sequential,
                                      'no_type', nullif(payment_type, 'not_defined') IS NULL,
                                      'type', nullif(payment_type, 'not_defined'))) AS main,
                     count(*) AS payment_row_count
              FROM {raw}.order_payments WHERE order_id IS NOT NULL GROUP BY order_id)""",
    "stg_order_reviews": f"""
        SELECT w.review_id, order_id, w.score AS review_score, {_trimmed('w.title')} AS review_comment_title,
               {_trimmed('w.message')} AS review_comment_message, w.created AS review_created_at, w.answered AS review_answered_at,
               w.score >= 4 AS is_positive, w.score <= 2 AS is_negative
        FROM (SELECT order_id, min(named_struct(
                         'unanswered', review_answer_timestamp IS NULL, 'since_answer', {_EPOCH} - review_answer_timestamp,
                         'undated', review_creation_date IS NULL, 'since_creation', {_EPOCH} - review_creation_date,
                         'no_id', review_id IS NULL, 'review_id', review_id, 'score', review_score, 'title', review_comment_title,
                         'message', review_comment_message, 'created', review_creation_date, 'answered', review_answer_timestamp)) AS w
              FROM {{raw}}.order_reviews WHERE order_id IS NOT NULL AND review_score IS NOT NULL GROUP BY order_id)""",
    "stg_customers": f"""
        SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code, {_title_case('customer_city')} AS customer_city,
               upper(customer_state) AS customer_state
        FROM {{raw}}.customers WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL""",
    "stg_sellers": f"""
        SELECT seller_id, seller_zip_code_prefix AS zip_code, {_title_case('seller_city')} AS seller_city,
               upper(seller_state) AS seller_state
        FROM {{raw}}.sellers WHERE seller_id IS NOT NULL""",
    "stg_products": """
        SELECT product_id, coalesce(english, product_category_name, 'uncategorized') AS category, product_category_name AS category_pt,
               CAST(product_name_lenght AS INT) AS product_name_length,
               CAST(product_description_lenght AS INT) AS product_description_length, CAST(product_photos_qty AS INT) AS photos_qty,
               product_weight_g AS weight_g, product_length_cm AS length_cm, product_height_cm AS height_cm, product_width_cm AS width_cm
        FROM {raw}.products LEFT JOIN (
            SELECT product_category_name AS portuguese, min(product_category_name_english) AS english
            FROM {raw}.category_translation GROUP BY product_category_name) ON product_category_name = portuguese
        WHERE product_id IS NOT NULL""",
    "stg_geolocation": f"""
        SELECT geolocation_zip_code_prefix AS zip_code, upper(geolocation_state) AS state, {_title_case('min(geolocation_city)')} AS city,
               avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
        FROM {{raw}}.geolocation GROUP BY geolocation_zip_code_prefix, geolocation_state""",
}

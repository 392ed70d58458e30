"""DuckDB SQL that states what the staging and mart plans return.

Each ``*_SQL`` constant is a self-contained query over the raw tables
registered as views under their own names. The test suite runs them in
DuckDB and compares the rows with the Spark plans; they are a second,
independent statement of the same definitions, not used at run time.
Build times (``_loaded_at``) are left out.
"""

from __future__ import annotations


def rounded_ratio_sql(n: str, d: str, s: int) -> str:
    """SQL for ``n / d`` rounded half away from zero to ``s`` places (exact)."""
    p = 10**s
    return (
        f"(CASE WHEN ({d}) > 0 THEN (sign(({n})::HUGEINT) * ((2 * abs(({n})::HUGEINT) * {p} "
        f"+ ({d})::HUGEINT) // (2 * ({d})::HUGEINT)))::DOUBLE / {p} END)"
    )


def title_case_sql(s: str) -> str:
    """SQL title case: lower-case, capitalize after start, space, '-' or '/'."""
    low = f"lower({s})"
    return (
        f"(CASE WHEN {s} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"range(length({low})), lambda i: CASE WHEN i = 0 OR substr({low}, i, 1) IN (' ', '-', '/') "
        f"THEN upper(substr({low}, i + 1, 1)) ELSE substr({low}, i + 1, 1) END), '') END)"
    )


def money_sql(x: str) -> str:
    return f"({x})::DECIMAL(24,6)"


STG_ORDERS = """
SELECT order_id, customer_id, order_status,
       order_purchase_timestamp AS purchased_at, order_approved_at AS approved_at,
       order_delivered_carrier_date AS shipped_at, order_delivered_customer_date AS delivered_at,
       order_estimated_delivery_date AS estimated_delivery_at,
       order_status = 'delivered' AS is_delivered, order_status = 'canceled' AS is_canceled,
       order_delivered_customer_date IS NOT NULL AS has_delivery_date,
       date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE)::INT
           AS delivery_days,
       date_diff('day', order_estimated_delivery_date::DATE,
                 order_delivered_customer_date::DATE)::INT AS delay_days,
       order_purchase_timestamp::DATE AS order_date
FROM shop_orders WHERE order_id IS NOT NULL
"""

STG_ORDER_ITEMS = f"""
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date AS shipping_limit_at,
       price, freight_value, ({money_sql('price')} + {money_sql('freight_value')})::DOUBLE AS item_total
FROM order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
"""

STG_ORDER_PAYMENTS = f"""
SELECT order_id, sum({money_sql('payment_value')})::DOUBLE AS total_payment_value,
       max(payment_installments) AS max_installments,
       max(CASE WHEN rn = 1 AND payment_value IS NOT NULL THEN payment_type END)
           AS primary_payment_type,
       count(*)::BIGINT AS payment_row_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_value DESC NULLS LAST,
           payment_sequential ASC NULLS LAST, payment_type ASC NULLS LAST) AS rn
  FROM (SELECT order_id, payment_sequential, nullif(payment_type, 'not_defined') AS payment_type,
               payment_installments, payment_value
        FROM order_payments WHERE order_id IS NOT NULL)
)
GROUP BY order_id
"""

STG_ORDER_REVIEWS = """
SELECT review_id, order_id, review_score,
       nullif(trim(review_comment_title, ' '), '') AS review_comment_title,
       nullif(trim(review_comment_message, ' '), '') AS review_comment_message,
       review_creation_date AS review_created_at, review_answer_timestamp AS review_answered_at,
       review_score >= 4 AS is_positive, review_score <= 2 AS is_negative
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
           review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
           review_id ASC NULLS LAST, review_score ASC, review_comment_title ASC NULLS FIRST,
           review_comment_message ASC NULLS FIRST) AS rn
  FROM order_reviews WHERE order_id IS NOT NULL AND review_score IS NOT NULL
) WHERE rn = 1
"""

STG_CUSTOMERS = f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code,
       {title_case_sql('customer_city')} AS customer_city, upper(customer_state) AS customer_state
FROM customers WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
"""

STG_SELLERS = f"""
SELECT seller_id, seller_zip_code_prefix AS zip_code,
       {title_case_sql('seller_city')} AS seller_city, upper(seller_state) AS seller_state
FROM sellers WHERE seller_id IS NOT NULL
"""

STG_PRODUCTS = """
SELECT p.product_id,
       coalesce(t.product_category_name_english, p.product_category_name, 'uncategorized')
           AS category,
       p.product_category_name AS category_pt,
       p.product_name_lenght::INT AS product_name_length,
       p.product_description_lenght::INT AS product_description_length,
       p.product_photos_qty::INT AS photos_qty,
       p.product_weight_g AS weight_g, p.product_length_cm AS length_cm,
       p.product_height_cm AS height_cm, p.product_width_cm AS width_cm
FROM products p
LEFT JOIN (SELECT product_category_name, min(product_category_name_english)
               AS product_category_name_english
           FROM category_translation GROUP BY 1) t
  ON p.product_category_name = t.product_category_name
WHERE p.product_id IS NOT NULL
"""

STG_GEOLOCATION = f"""
SELECT geolocation_zip_code_prefix AS zip_code, upper(geolocation_state) AS state,
       {title_case_sql('min(geolocation_city)')} AS city,
       avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM geolocation GROUP BY geolocation_zip_code_prefix, geolocation_state
"""

FCT_ORDERS = f"""
SELECT o.order_id, c.customer_unique_id, c.customer_city, c.customer_state, o.order_status,
       o.order_date, o.purchased_at, o.delivered_at, o.estimated_delivery_at,
       i.item_count, i.items_revenue, i.total_freight, i.gross_revenue,
       p.total_payment_value, p.primary_payment_type, p.max_installments,
       o.delivery_days, o.delay_days, o.is_delivered, o.is_canceled, o.delay_days > 0 AS is_late,
       r.review_score, r.is_positive AS review_is_positive, r.is_negative AS review_is_negative
FROM stg_orders o
LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
LEFT JOIN (SELECT order_id, count(*)::BIGINT AS item_count,
                  sum({money_sql('price')})::DOUBLE AS items_revenue,
                  sum({money_sql('freight_value')})::DOUBLE AS total_freight,
                  sum({money_sql('price')} + {money_sql('freight_value')})::DOUBLE AS gross_revenue
           FROM stg_order_items GROUP BY order_id) i ON o.order_id = i.order_id
LEFT JOIN stg_order_payments p ON o.order_id = p.order_id
LEFT JOIN stg_order_reviews r ON o.order_id = r.order_id
"""

STAGING_CTES = (
    f"stg_orders AS ({STG_ORDERS}), stg_order_items AS ({STG_ORDER_ITEMS}), "
    f"stg_order_payments AS ({STG_ORDER_PAYMENTS}), stg_order_reviews AS ({STG_ORDER_REVIEWS}), "
    f"stg_customers AS ({STG_CUSTOMERS}), stg_sellers AS ({STG_SELLERS})"
)
FACT_CTES = f"{STAGING_CTES}, fct_orders AS ({FCT_ORDERS})"

FCT_DELIVERY_PERFORMANCE = f"""
SELECT i.seller_id, s.seller_state, f.customer_state,
       date_trunc('month', f.order_date)::DATE AS year_month,
       count(*)::BIGINT AS orders_delivered,
       {rounded_ratio_sql('sum(f.delivery_days)', 'count(f.delivery_days)', 1)} AS avg_delivery_days,
       {rounded_ratio_sql('sum(f.delay_days)', 'count(f.delay_days)', 1)} AS avg_delay_days,
       count(*) FILTER (WHERE f.is_late)::BIGINT AS late_orders,
       {rounded_ratio_sql('count(*) FILTER (WHERE f.is_late) * 100', 'count(*)', 1)} AS late_rate_pct,
       {rounded_ratio_sql('sum(f.review_score)', 'count(f.review_score)', 2)} AS avg_review_score,
       count(f.review_score)::BIGINT AS reviewed_orders
FROM (SELECT * FROM fct_orders WHERE is_delivered) f
LEFT JOIN stg_order_items i ON f.order_id = i.order_id
LEFT JOIN stg_sellers s ON i.seller_id = s.seller_id
GROUP BY i.seller_id, s.seller_state, f.customer_state, date_trunc('month', f.order_date)
"""

FCT_SELLER_PERFORMANCE = f"""
SELECT i.seller_id, s.seller_city, s.seller_state,
       count(DISTINCT i.order_id)::BIGINT AS total_orders,
       count(DISTINCT i.product_id)::BIGINT AS distinct_products,
       round(sum({money_sql('i.price')}), 2)::DOUBLE AS total_revenue,
       round(sum({money_sql('i.freight_value')}), 2)::DOUBLE AS total_freight_charged,
       {rounded_ratio_sql(f"sum({money_sql('i.price')}) * 1000000", 'count(i.price) * 1000000', 2)}
           AS avg_item_price,
       count(*) FILTER (WHERE f.is_delivered)::BIGINT AS delivered_orders,
       count(*) FILTER (WHERE f.is_canceled)::BIGINT AS canceled_orders,
       count(*) FILTER (WHERE f.is_late)::BIGINT AS late_orders,
       {rounded_ratio_sql('count(*) FILTER (WHERE f.is_late) * 100',
                          'count(*) FILTER (WHERE f.is_delivered)', 1)} AS late_rate_pct,
       {rounded_ratio_sql('sum(f.delivery_days) FILTER (WHERE f.is_delivered)',
                          'count(f.delivery_days) FILTER (WHERE f.is_delivered)', 1)}
           AS avg_delivery_days,
       count(f.review_score)::BIGINT AS reviewed_orders,
       {rounded_ratio_sql('sum(f.review_score)', 'count(f.review_score)', 2)} AS avg_review_score,
       count(*) FILTER (WHERE f.review_is_positive)::BIGINT AS positive_reviews,
       count(*) FILTER (WHERE f.review_is_negative)::BIGINT AS negative_reviews
FROM stg_order_items i
LEFT JOIN fct_orders f ON i.order_id = f.order_id
LEFT JOIN stg_sellers s ON i.seller_id = s.seller_id
GROUP BY i.seller_id, s.seller_city, s.seller_state
"""


def rfm_sql(as_of: str = "2018-10-17", facts: str = "fct_orders") -> str:
    """RFM scores over ``facts`` as of a date (quintiles with the SQL ``ntile``)."""
    return f"""
SELECT customer_unique_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       {rounded_ratio_sql('r_score + f_score + m_score', '3', 2)} AS rfm_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
            WHEN r_score >= 4 THEN 'Recent Customers'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
            WHEN r_score <= 2 THEN 'Lost'
            ELSE 'Potential Loyalists' END AS segment,
       DATE '{as_of}' AS as_of_date
FROM (
  SELECT *,
    (6 - ntile(5) OVER (ORDER BY recency_days ASC NULLS LAST,
                        customer_unique_id ASC NULLS LAST))::INT AS r_score,
    ntile(5) OVER (ORDER BY frequency ASC NULLS LAST, customer_unique_id ASC NULLS LAST)::INT
        AS f_score,
    ntile(5) OVER (ORDER BY monetary ASC NULLS LAST, customer_unique_id ASC NULLS LAST)::INT
        AS m_score
  FROM (
    SELECT customer_unique_id,
           date_diff('day', max(order_date), DATE '{as_of}')::INT AS recency_days,
           count(*)::BIGINT AS frequency,
           round(sum({money_sql('gross_revenue')}), 2)::DOUBLE AS monetary
    FROM {facts} WHERE is_delivered AND gross_revenue IS NOT NULL
    GROUP BY customer_unique_id
  )
)
"""


FCT_CUSTOMER_LTV = f"""
SELECT customer_unique_id, count(*)::BIGINT AS total_orders,
       round(sum({money_sql('gross_revenue')}), 2)::DOUBLE AS total_revenue,
       {rounded_ratio_sql(f"sum({money_sql('gross_revenue')}) * 1000000",
                          'count(gross_revenue) * 1000000', 2)} AS avg_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       date_diff('day', min(order_date), DATE '2018-10-17')::INT AS customer_age_days,
       date_diff('day', max(order_date), DATE '2018-10-17')::INT AS recency_days,
       {rounded_ratio_sql("date_diff('day', min(order_date), max(order_date))", 'count(*) - 1', 1)}
           AS avg_days_between_orders,
       {rounded_ratio_sql('sum(review_score)', 'count(review_score)', 2)} AS avg_review_score,
       count(review_score)::BIGINT AS reviewed_orders,
       CASE WHEN date_diff('day', min(order_date), DATE '2018-10-17') > 0 THEN
         {rounded_ratio_sql(f"round(sum({money_sql('gross_revenue')}), 2) * 100 * 365",
                            "date_diff('day', min(order_date), DATE '2018-10-17') * 100", 2)}
       END AS projected_annual_ltv,
       CASE WHEN count(*) = 1 THEN 'One-Time' WHEN count(*) <= 3 THEN 'Occasional'
            WHEN count(*) <= 7 THEN 'Regular' ELSE 'VIP' END AS customer_tier,
       DATE '2018-10-17' AS as_of_date
FROM fct_orders WHERE is_delivered
GROUP BY customer_unique_id
"""

DIM_SELLERS_SCD = f"""
SELECT seller_id || '_v' || version_number AS seller_version_key, seller_id, seller_city,
       seller_state, valid_from, valid_to, is_current, version_number
FROM (
  SELECT *,
    row_number() OVER w AS version_number,
    (lead(valid_from) OVER w - INTERVAL 1 DAY)::DATE AS valid_to,
    row_number() OVER w = count(*) OVER (PARTITION BY seller_id) AS is_current
  FROM (SELECT seller_id, {title_case_sql('seller_city')} AS seller_city,
               upper(seller_state) AS seller_state, effective_date AS valid_from
        FROM seller_location_history)
  WINDOW w AS (PARTITION BY seller_id ORDER BY valid_from, seller_city, seller_state)
)
"""

STAGE_ORDERS_SQL = STG_ORDERS
STAGE_ORDER_ITEMS_SQL = STG_ORDER_ITEMS
STAGE_ORDER_PAYMENTS_SQL = STG_ORDER_PAYMENTS
STAGE_ORDER_REVIEWS_SQL = STG_ORDER_REVIEWS
STAGE_CUSTOMERS_SQL = STG_CUSTOMERS
STAGE_SELLERS_SQL = STG_SELLERS
STAGE_PRODUCTS_SQL = STG_PRODUCTS
STAGE_GEOLOCATION_SQL = STG_GEOLOCATION
ORDER_FACTS_SQL = f"WITH {STAGING_CTES} {FCT_ORDERS}"
DELIVERY_PERFORMANCE_SQL = f"WITH {FACT_CTES} {FCT_DELIVERY_PERFORMANCE}"
SELLER_PERFORMANCE_SQL = f"WITH {FACT_CTES} {FCT_SELLER_PERFORMANCE}"
RFM_SEGMENTS_SQL = f"WITH {FACT_CTES} {rfm_sql()}"
CUSTOMER_LTV_SQL = f"WITH {FACT_CTES} {FCT_CUSTOMER_LTV}"
SELLER_SCD_SQL = DIM_SELLERS_SCD


# ----------------------------------------------------------- marts as CTEs

LANES_CTE = f"fct_delivery_performance AS ({FCT_DELIVERY_PERFORMANCE})"
RFM_CTE = f"fct_rfm_segments AS ({rfm_sql()})"
MART_CTES = (
    f"{FACT_CTES}, {LANES_CTE}, {RFM_CTE}, fct_seller_performance AS ({FCT_SELLER_PERFORMANCE}), "
    f"fct_customer_ltv AS ({FCT_CUSTOMER_LTV})"
)


def _month(x: str) -> str:
    return f"date_trunc('month', {x})::DATE"


def _mean_money(x: str) -> str:
    return (
        f"(CASE WHEN count({x}) > 0 THEN sum({money_sql(x)})::DOUBLE / count({x}) END)"
    )


def _sum_money(x: str) -> str:
    return f"sum({money_sql(x)})::DOUBLE"


# ------------------------------------------------------------- BI metrics

ORDER_METRICS_SQL = f"""WITH {FACT_CTES}
SELECT customer_state, order_status, count(*)::BIGINT AS count_orders,
       {_sum_money('gross_revenue')} AS total_gross_revenue,
       {_mean_money('gross_revenue')} AS avg_order_value,
       {_sum_money('total_payment_value')} AS total_payment_value,
       {_sum_money('total_freight')} AS total_freight,
       avg(review_score) AS avg_review_score,
       avg(delivery_days) FILTER (WHERE is_delivered) AS avg_delivery_days,
       count(*) FILTER (WHERE is_late)::BIGINT AS count_late_orders,
       (count(*) FILTER (WHERE is_late))::DOUBLE / count(*) AS late_rate,
       count(review_score)::BIGINT AS count_reviewed_orders
FROM fct_orders GROUP BY customer_state, order_status
"""

CUSTOMER_METRICS_SQL = f"""WITH {FACT_CTES}, {RFM_CTE}
SELECT segment, count(DISTINCT customer_unique_id)::BIGINT AS count_customers,
       avg(rfm_score) AS avg_rfm_score, {_sum_money('monetary')} AS total_lifetime_revenue,
       {_mean_money('monetary')} AS avg_monetary, avg(recency_days) AS avg_recency_days,
       avg(frequency) AS avg_frequency
FROM fct_rfm_segments GROUP BY segment
"""

LANE_METRICS_SQL = f"""WITH {FACT_CTES}, {LANES_CTE}
SELECT seller_state || ' → ' || customer_state AS delivery_lane,
       sum(orders_delivered)::BIGINT AS total_orders_delivered,
       avg(avg_delivery_days) AS avg_delivery_days, avg(avg_delay_days) AS avg_delay_days,
       sum(late_orders)::BIGINT AS total_late_orders, avg(late_rate_pct) AS avg_late_rate,
       avg(avg_review_score) AS avg_review_score, count(*)::BIGINT AS count_lanes
FROM fct_delivery_performance GROUP BY 1
"""

JOINED_METRICS_SQL = f"""WITH {FACT_CTES}, {LANES_CTE}, {RFM_CTE},
f AS (SELECT customer_state, customer_unique_id, gross_revenue, {_month('order_date')} AS m
      FROM fct_orders),
o AS (SELECT customer_state, count(*)::BIGINT AS count_orders,
             {_sum_money('gross_revenue')} AS total_gross_revenue FROM f GROUP BY 1),
r AS (SELECT x.customer_state, {_sum_money('r.monetary')} AS total_lifetime_revenue
      FROM (SELECT DISTINCT customer_state, customer_unique_id FROM f) x
      JOIN fct_rfm_segments r ON x.customer_unique_id = r.customer_unique_id GROUP BY 1),
l AS (SELECT x.customer_state, sum(l.orders_delivered)::BIGINT AS total_orders_delivered
      FROM (SELECT DISTINCT customer_state, m FROM f) x
      JOIN fct_delivery_performance l ON x.customer_state = l.customer_state AND x.m = l.year_month
      GROUP BY 1)
SELECT o.customer_state, o.count_orders, o.total_gross_revenue, r.total_lifetime_revenue,
       l.total_orders_delivered
FROM o LEFT JOIN r ON o.customer_state IS NOT DISTINCT FROM r.customer_state
LEFT JOIN l ON o.customer_state IS NOT DISTINCT FROM l.customer_state
"""

REVENUE_BY_SEGMENT_SQL = f"""WITH {FACT_CTES}, {RFM_CTE}
SELECT r.segment, {_sum_money('f.gross_revenue')} AS total_gross_revenue,
       count(*)::BIGINT AS count_orders, count(DISTINCT r.customer_unique_id)::BIGINT AS count_customers
FROM fct_orders f LEFT JOIN fct_rfm_segments r ON f.customer_unique_id = r.customer_unique_id
GROUP BY r.segment
"""

LATE_RATE_BY_MONTH_SQL = f"""WITH {FACT_CTES}
SELECT {_month('order_date')} AS order_month, count(*)::BIGINT AS count_orders,
       count(*) FILTER (WHERE is_late)::BIGINT AS count_late_orders,
       (count(*) FILTER (WHERE is_late))::DOUBLE / count(*) AS late_rate
FROM fct_orders GROUP BY 1
"""

DELIVERY_BY_SELLER_STATE_SQL = f"""WITH {FACT_CTES}, {LANES_CTE},
x AS (SELECT DISTINCT customer_state, {_month('order_date')} AS m FROM fct_orders),
j AS (SELECT l.*, l.year_month IS NOT NULL AS hit FROM x
      LEFT JOIN fct_delivery_performance l ON x.customer_state = l.customer_state
                                          AND x.m = l.year_month),
g AS (SELECT DISTINCT seller_state FROM j),
reached AS (SELECT DISTINCT seller_id, seller_state, customer_state, year_month,
                   avg_delivery_days, late_rate_pct, avg_review_score FROM j WHERE hit)
SELECT g.seller_state, avg(r.avg_delivery_days) AS avg_delivery_days,
       avg(r.late_rate_pct) AS avg_late_rate, avg(r.avg_review_score) AS avg_review_score
FROM g LEFT JOIN reached r ON g.seller_state IS NOT DISTINCT FROM r.seller_state
GROUP BY g.seller_state
"""

AT_RISK_CUSTOMERS_SQL = f"""WITH {FACT_CTES}, {RFM_CTE}
SELECT customer_unique_id, rfm_score, {_sum_money('monetary')} AS total_lifetime_revenue,
       avg(recency_days) AS avg_recency_days
FROM fct_rfm_segments WHERE segment IN ('At Risk', 'Cant Lose Them')
GROUP BY customer_unique_id, rfm_score
"""

DRILL_DOWN_ORDERS_SQL = f"""WITH {FACT_CTES}
SELECT order_id, customer_unique_id, order_date, order_status, gross_revenue FROM fct_orders
WHERE is_late AND {_month('order_date')} = DATE '2018-03-01'
"""

DRILL_DOWN_CUSTOMERS_SQL = f"""WITH {FACT_CTES}, {RFM_CTE}
SELECT customer_unique_id, segment, rfm_score, recency_days, frequency, monetary
FROM fct_rfm_segments WHERE segment = 'Champions'
"""

DRILL_DOWN_LANES_SQL = f"""WITH {FACT_CTES}, {LANES_CTE}
SELECT seller_id, seller_state, customer_state, year_month, orders_delivered, avg_delivery_days,
       late_rate_pct
FROM fct_delivery_performance WHERE seller_state = 'KA'
"""

ORDER_TIME_GRAINS_SQL = f"""WITH {FACT_CTES},
f AS (SELECT order_date, gross_revenue FROM fct_orders WHERE order_date IS NOT NULL)
SELECT 'date' AS grain, order_date AS period_start, count(*)::BIGINT AS count_orders,
       {_sum_money('gross_revenue')} AS total_gross_revenue FROM f GROUP BY 2
UNION ALL
SELECT 'month', date_trunc('month', order_date)::DATE, count(*)::BIGINT,
       {_sum_money('gross_revenue')} FROM f GROUP BY 2
UNION ALL
SELECT 'quarter', date_trunc('quarter', order_date)::DATE, count(*)::BIGINT,
       {_sum_money('gross_revenue')} FROM f GROUP BY 2
UNION ALL
SELECT 'year', date_trunc('year', order_date)::DATE, count(*)::BIGINT,
       {_sum_money('gross_revenue')} FROM f GROUP BY 2
"""

FORMATTED_ORDER_METRICS_SQL = f"""WITH {FACT_CTES},
a AS (SELECT order_status, count(*)::BIGINT AS count_orders,
             sum({money_sql('gross_revenue')}) AS rev,
             {rounded_ratio_sql('sum(delivery_days) FILTER (WHERE is_delivered)',
                                'count(delivery_days) FILTER (WHERE is_delivered)', 1)} AS days,
             {rounded_ratio_sql('count(*) FILTER (WHERE is_late) * 100', 'count(*)', 1)} AS rate
      FROM fct_orders GROUP BY order_status)
SELECT order_status, count_orders,
       CASE WHEN rev IS NOT NULL THEN
         format('{{:,.2f}}', {rounded_ratio_sql('rev * 1000000', '1000000', 2)}) END
           AS total_gross_revenue_text,
       CASE WHEN days IS NOT NULL THEN format('{{:,.1f}}', days) END AS avg_delivery_days_text,
       CASE WHEN rate IS NOT NULL THEN format('{{:,.1f}}', rate) || '%' END AS late_rate_text
FROM a
"""

SEGMENT_HEALTH_SUMMARY_SQL = f"""WITH {FACT_CTES}, {RFM_CTE}
SELECT CASE WHEN segment IN ('Champions', 'Loyal Customers') THEN '1 - High Value'
            WHEN segment IN ('At Risk', 'Cant Lose Them') THEN '2 - At Risk'
            WHEN segment IN ('Potential Loyalists', 'Recent Customers') THEN '3 - Growing'
            WHEN segment = 'Lost' THEN '4 - Lost' ELSE '5 - Unknown' END AS segment_health,
       count(DISTINCT customer_unique_id)::BIGINT AS count_customers,
       {_sum_money('monetary')} AS total_lifetime_revenue
FROM fct_rfm_segments GROUP BY 1
"""

SEGMENTS_BY_SCORE_SQL = f"""WITH {FACT_CTES}, {RFM_CTE}
SELECT segment, avg_rfm_score, count_customers,
       row_number() OVER (ORDER BY avg_rfm_score ASC NULLS LAST, segment ASC NULLS LAST)::INT
           AS sort_rank
FROM (SELECT segment, avg(rfm_score) AS avg_rfm_score, count(*)::BIGINT AS count_customers
      FROM fct_rfm_segments GROUP BY segment)
"""

ORDER_FLAGS_YES_NO_SQL = f"""WITH {FACT_CTES}
SELECT CASE WHEN is_delivered THEN 'Yes' ELSE 'No' END AS is_delivered,
       CASE WHEN is_late THEN 'Yes' ELSE 'No' END AS is_late,
       count(*)::BIGINT AS count_orders, {_sum_money('gross_revenue')} AS total_gross_revenue
FROM fct_orders GROUP BY 1, 2
"""

ESTIMATED_MONTH_METRICS_SQL = f"""WITH {FACT_CTES}
SELECT {_month('estimated_delivery_at')} AS estimated_month, count(*)::BIGINT AS count_orders,
       count(*) FILTER (WHERE is_late)::BIGINT AS count_late_orders,
       avg(delay_days) AS avg_delay_days
FROM fct_orders GROUP BY 1
"""

# ----------------------------------------------------------------- quality

ORDERS_MISSING_CUSTOMER_SQL = f"""WITH {FACT_CTES}
SELECT order_id, order_status, order_date FROM fct_orders WHERE customer_unique_id IS NULL
"""

REPEATED_ORDER_IDS_SQL = f"""WITH {STAGING_CTES}
SELECT order_id, count(*)::BIGINT AS occurrences FROM stg_orders
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

INVALID_REVIEW_SCORES_SQL = f"""WITH {STAGING_CTES}
SELECT review_score, count(*)::BIGINT AS occurrences FROM stg_order_reviews
WHERE review_score IS NOT NULL AND review_score NOT IN (1, 2, 3, 4, 5) GROUP BY review_score
"""


def _orphans(child: str, ref: str, parent: str, key: str) -> str:
    return (
        f"SELECT '{child}.{ref} -> {parent}.{key}' AS relation, "
        f"(count(*) FILTER (WHERE c.{ref} IS NOT NULL AND c.{ref} NOT IN "
        f"(SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)))::BIGINT AS orphan_rows, "
        f"(count(*) FILTER (WHERE c.{ref} IS NULL))::BIGINT AS null_refs FROM {child} c"
    )


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    _orphans(*r)
    for r in [
        ("order_items", "order_id", "shop_orders", "order_id"),
        ("order_items", "seller_id", "sellers", "seller_id"),
        ("order_items", "product_id", "products", "product_id"),
        ("order_payments", "order_id", "shop_orders", "order_id"),
        ("order_reviews", "order_id", "shop_orders", "order_id"),
        ("shop_orders", "customer_id", "customers", "customer_id"),
        ("customers", "customer_id", "shop_orders", "customer_id"),
    ]
)

_RAW = ["shop_orders", "customers", "order_items", "order_payments", "order_reviews", "sellers",
        "products", "category_translation", "geolocation", "seller_location_history"]

DUPLICATE_RAW_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows, "
    f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT "
    f"AS repeated_rows"
    for t in _RAW
)


def _quality_sql() -> str:
    from marketlens.plans.quality import REFRESH_ASSERTIONS

    parts = []
    for a in REFRESH_ASSERTIONS:
        rel = a.table_name
        col = a.column_name
        if a.check_name == "not_null":
            fails = f"(SELECT count(*) FROM {rel} WHERE {col} IS NULL)"
        elif a.check_name == "unique":
            fails = (f"(SELECT count(*) FROM (SELECT {col} FROM {rel} WHERE {col} IS NOT NULL "
                     f"GROUP BY {col} HAVING count(*) > 1))")
        else:
            values = ", ".join(str(v) for v in a.accepted)
            fails = (f"(SELECT count(DISTINCT {col}) FROM {rel} WHERE {col} IS NOT NULL "
                     f"AND {col} NOT IN ({values}))")
        parts.append(
            f"SELECT '{rel}' AS table_name, '{col}' AS column_name, '{a.check_name}' AS check_name, "
            f"{fails}::BIGINT AS failures, {fails} = 0 AS passed"
        )
    ctes = (
        f"{MART_CTES}, stg_products AS ({STG_PRODUCTS}), stg_geolocation AS ({STG_GEOLOCATION}), "
        f"dim_sellers_scd AS ({DIM_SELLERS_SCD})"
    )
    return f"WITH {ctes}\n" + "\nUNION ALL\n".join(parts)


QUALITY_REPORT_SQL = _quality_sql()

# --------------------------------------------------------------- analyses

SELLER_VERSION_AT_PURCHASE_SQL = f"""WITH {STAGING_CTES}, dim AS ({DIM_SELLERS_SCD}),
lines AS (SELECT i.order_id, i.order_item_id, i.seller_id, d.order_date
          FROM stg_order_items i JOIN (SELECT DISTINCT order_id, order_date FROM stg_orders) d
            ON i.order_id = d.order_id),
best AS (SELECT p.seller_id, p.order_date,
                arg_max(v.seller_version_key, v.version_number) AS seller_version_key,
                arg_max(v.seller_state, v.version_number) AS seller_state
         FROM (SELECT DISTINCT seller_id, order_date FROM lines) p
         JOIN dim v ON p.seller_id = v.seller_id AND v.valid_from <= p.order_date
                   AND (v.valid_to IS NULL OR p.order_date <= v.valid_to)
         GROUP BY p.seller_id, p.order_date)
SELECT l.order_id, l.order_item_id, l.seller_id, l.order_date, b.seller_version_key,
       b.seller_state AS seller_state_at_purchase
FROM lines l LEFT JOIN best b ON l.seller_id = b.seller_id AND l.order_date = b.order_date
"""

SELLER_RELOCATIONS_SQL = f"""WITH dim AS ({DIM_SELLERS_SCD}),
c AS (SELECT *, lag(seller_state) OVER w AS prev_state, lag(seller_city) OVER w AS prev_city,
             row_number() OVER w AS rn
      FROM dim WINDOW w AS (PARTITION BY seller_id ORDER BY version_number))
SELECT seller_id, count(*)::BIGINT AS versions,
       count(*) FILTER (WHERE rn > 1 AND seller_state IS DISTINCT FROM prev_state)::BIGINT
           AS state_changes,
       count(*) FILTER (WHERE rn > 1 AND seller_city IS DISTINCT FROM prev_city)::BIGINT
           AS city_changes,
       min(valid_from) AS first_valid_from, max(seller_state) FILTER (WHERE is_current)
           AS current_state
FROM c GROUP BY seller_id
"""

SELLER_STATE_MOVES_SQL = f"""WITH {STAGING_CTES}, dim AS ({DIM_SELLERS_SCD}),
kept AS (SELECT seller_id, valid_from, arg_max(seller_state, version_number) AS state FROM dim GROUP BY ALL),
steps AS (SELECT *, lag(state) OVER w AS from_state, row_number() OVER w AS n
          FROM kept WINDOW w AS (PARTITION BY seller_id ORDER BY valid_from)),
bounds AS (SELECT * FROM steps WHERE n = 1 OR state IS DISTINCT FROM from_state),
moves AS (SELECT *, lag(valid_from) OVER w AS begin_before, lead(valid_from) OVER w AS end_after
          FROM bounds WINDOW w AS (PARTITION BY seller_id ORDER BY valid_from)),
lines AS (SELECT i.seller_id, o.order_date, o.delivery_days, o.delay_days
          FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id WHERE o.is_delivered),
sides AS (SELECT m.seller_id, m.valid_from, m.from_state, m.state, l.delivery_days AS days, l.delay_days > 0 AS late,
                 l.order_date < m.valid_from AS before, l.order_date >= m.valid_from AS after
          FROM moves m LEFT JOIN lines l ON l.seller_id = m.seller_id AND l.order_date >= m.begin_before
               AND (m.end_after IS NULL OR l.order_date < m.end_after)
          WHERE m.n > 1)
SELECT seller_id, valid_from AS moved_on, from_state, state AS to_state,
       {', '.join(f"""count(*) FILTER ({s})::BIGINT AS items_{s},
       (20 * sum(days) FILTER ({s}) + count(days) FILTER ({s})) // (2 * nullif(count(days) FILTER ({s}), 0)) / 10.0 AS avg_delivery_days_{s},
       (2000 * count(*) FILTER ({s} AND late) + count(*) FILTER ({s})) // (2 * nullif(count(*) FILTER ({s}), 0)) / 10.0 AS late_rate_pct_{s}"""
                  for s in ("before", "after"))}
FROM sides GROUP BY ALL
"""

MONTHLY_COHORT_RETENTION_SQL = f"""WITH {FACT_CTES},
a AS (SELECT DISTINCT customer_unique_id, {_month('order_date')} AS month FROM fct_orders
      WHERE is_delivered AND customer_unique_id IS NOT NULL),
c AS (SELECT customer_unique_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month,
       ((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month))::INT
           AS months_since,
       count(*)::BIGINT AS active_customers, any_value(s.cohort_size)::BIGINT AS cohort_size,
       count(*)::DOUBLE / any_value(s.cohort_size) AS retention
FROM a JOIN c USING (customer_unique_id) JOIN s USING (cohort_month)
GROUP BY 1, 2
"""

CUSTOMER_TIER_SUMMARY_SQL = f"""WITH {FACT_CTES}, fct_customer_ltv AS ({FCT_CUSTOMER_LTV}),
t AS (SELECT customer_tier, count(*)::BIGINT AS customers,
             sum({money_sql('total_revenue')}) AS rev, avg(total_orders) AS avg_orders,
             avg(projected_annual_ltv) AS avg_projected_annual_ltv
      FROM fct_customer_ltv GROUP BY 1)
SELECT customer_tier, customers, rev::DOUBLE AS total_revenue,
       rev::DOUBLE / (SELECT sum(rev) FROM t)::DOUBLE AS revenue_share, avg_orders,
       avg_projected_annual_ltv
FROM t
"""

TOP_SELLERS_BY_STATE_SQL = f"""WITH {FACT_CTES},
sp AS ({FCT_SELLER_PERFORMANCE})
SELECT seller_state, seller_rank, seller_id, seller_city, total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY seller_state ORDER BY total_revenue DESC NULLS LAST,
         seller_id ASC NULLS LAST, seller_city ASC NULLS LAST)::INT AS seller_rank FROM sp)
WHERE seller_rank <= 10
"""

GEOLOCATION_ZIP_CONFLICTS_SQL = """
SELECT zip_code, count(*)::BIGINT AS state_count, sum(n)::BIGINT AS row_count,
       string_agg(state, ',' ORDER BY state) AS states
FROM (SELECT geolocation_zip_code_prefix AS zip_code, upper(geolocation_state) AS state,
             count(*) AS n
      FROM geolocation
      WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_state IS NOT NULL
      GROUP BY 1, 2)
GROUP BY zip_code HAVING count(*) >= 2
"""

DELIVERED_WITHOUT_ITEMS_SQL = f"""WITH {FACT_CTES}
SELECT order_id, customer_unique_id, order_date, total_payment_value FROM fct_orders
WHERE is_delivered AND item_count IS NULL
"""

CATEGORY_PERFORMANCE_SQL = f"""WITH {FACT_CTES}, stg_products AS ({STG_PRODUCTS})
SELECT p.category, count(*)::BIGINT AS item_rows, count(DISTINCT i.order_id)::BIGINT AS orders,
       {_sum_money('i.price')} AS revenue, {_mean_money('i.price')} AS avg_price,
       count(*) FILTER (WHERE f.is_delivered)::BIGINT AS delivered_items,
       count(*) FILTER (WHERE f.is_late)::BIGINT AS late_items,
       avg(f.review_score) AS avg_review_score
FROM stg_order_items i LEFT JOIN stg_products p ON i.product_id = p.product_id
LEFT JOIN fct_orders f ON i.order_id = f.order_id
GROUP BY p.category
"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""WITH {STAGING_CTES}, stg_products AS ({STG_PRODUCTS})
SELECT p.category, {_month('d.order_date')} AS order_month, count(*)::BIGINT AS item_rows,
       {_sum_money('i.price')} AS revenue, {_sum_money('i.freight_value')} AS freight
FROM stg_order_items i JOIN (SELECT DISTINCT order_id, order_date FROM stg_orders) d
  ON i.order_id = d.order_id
LEFT JOIN stg_products p ON i.product_id = p.product_id
GROUP BY 1, 2
"""

SELLER_MONTHLY_REVENUE_SQL = f"""WITH {STAGING_CTES}
SELECT i.seller_id, {_month('d.order_date')} AS order_month, count(*)::BIGINT AS item_rows,
       count(DISTINCT i.order_id)::BIGINT AS orders, {_sum_money('i.price')} AS revenue,
       {_sum_money('i.freight_value')} AS freight
FROM stg_order_items i JOIN (SELECT DISTINCT order_id, order_date FROM stg_orders) d
  ON i.order_id = d.order_id
GROUP BY 1, 2
"""

CUSTOMER_STATE_SUMMARY_SQL = f"""WITH {FACT_CTES}
SELECT customer_state, count(DISTINCT customer_unique_id)::BIGINT AS customers,
       count(*)::BIGINT AS orders, count(*) FILTER (WHERE is_delivered)::BIGINT AS delivered_orders,
       sum({money_sql('gross_revenue')}) FILTER (WHERE is_delivered)::DOUBLE AS delivered_revenue,
       CASE WHEN count(*) FILTER (WHERE is_delivered) > 0 THEN
         (count(*) FILTER (WHERE is_delivered AND is_late))::DOUBLE
         / count(*) FILTER (WHERE is_delivered) END AS late_rate_delivered
FROM fct_orders GROUP BY customer_state
"""

PAYMENT_MIX_SQL = f"""WITH {FACT_CTES}
SELECT primary_payment_type, count(*)::BIGINT AS orders,
       {_sum_money('total_payment_value')} AS total_payment_value,
       avg(max_installments) AS avg_max_installments,
       count(*)::DOUBLE / (SELECT count(*) FROM fct_orders) AS order_share
FROM fct_orders GROUP BY primary_payment_type
"""

PAYMENT_INSTALLMENTS_DISTRIBUTION_SQL = f"""
SELECT nullif(payment_type, 'not_defined') AS payment_type, payment_installments,
       count(*)::BIGINT AS payment_rows, {_sum_money('payment_value')} AS total_value
FROM order_payments WHERE order_id IS NOT NULL GROUP BY 1, 2
"""

ORDER_PAYMENT_RECONCILIATION_SQL = f"""WITH {FACT_CTES},
c AS (SELECT *, round({money_sql('gross_revenue')} * 100) AS g,
             round({money_sql('total_payment_value')} * 100) AS p FROM fct_orders)
SELECT order_id, order_status, gross_revenue, total_payment_value,
       (p - g)::DOUBLE / 100 AS difference
FROM c
WHERE ((gross_revenue IS NULL) <> (total_payment_value IS NULL)) OR abs(p - g) > 1
"""

ORDER_LIFECYCLE_DURATIONS_SQL = f"""WITH {STAGING_CTES}
SELECT {_month('order_date')} AS order_month, count(*)::BIGINT AS orders,
       avg(epoch(approved_at) - epoch(purchased_at)) / 3600 AS avg_approval_hours,
       avg(epoch(shipped_at) - epoch(approved_at)) / 86400 AS avg_handling_days,
       avg(epoch(delivered_at) - epoch(shipped_at)) / 86400 AS avg_transit_days
FROM stg_orders GROUP BY 1
"""

REVIEW_RESPONSE_TIMES_SQL = f"""WITH {STAGING_CTES}
SELECT {_month('review_created_at')} AS created_month, count(*)::BIGINT AS reviews,
       count(review_answered_at)::BIGINT AS answered,
       avg(epoch(review_answered_at) - epoch(review_created_at)) / 3600 AS avg_response_hours,
       count(*) FILTER (WHERE review_score <= 2)::BIGINT AS low_scores
FROM stg_order_reviews GROUP BY 1
"""


def _rfm_grouped_sql(dates: list[str]) -> str:
    """RFM per scoring date over the facts up to that date (quintiles per date)."""
    values = ", ".join(f"(DATE '{d}')" for d in dates)
    return f"""
SELECT d, customer_unique_id, recency_days, frequency, monetary,
  CASE WHEN r >= 4 AND f >= 4 THEN 'Champions' WHEN r >= 3 AND f >= 3 THEN 'Loyal Customers'
       WHEN r >= 4 THEN 'Recent Customers' WHEN r <= 2 AND f >= 3 THEN 'At Risk'
       WHEN r <= 2 THEN 'Lost' ELSE 'Potential Loyalists' END AS segment
FROM (
  SELECT *,
    6 - ntile(5) OVER (PARTITION BY d ORDER BY recency_days ASC NULLS LAST,
                       customer_unique_id ASC NULLS LAST) AS r,
    ntile(5) OVER (PARTITION BY d ORDER BY frequency ASC NULLS LAST,
                   customer_unique_id ASC NULLS LAST) AS f
  FROM (
    SELECT s.d, o.customer_unique_id, date_diff('day', max(o.order_date), s.d)::INT AS recency_days,
           count(*)::BIGINT AS frequency,
           round(sum({money_sql('o.gross_revenue')}), 2)::DOUBLE AS monetary
    FROM fct_orders o JOIN (VALUES {values}) s(d) ON o.order_date <= s.d
    WHERE o.is_delivered AND o.gross_revenue IS NOT NULL
    GROUP BY s.d, o.customer_unique_id))
"""


RFM_SEGMENT_MIGRATION_SQL = f"""WITH {FACT_CTES},
s AS ({_rfm_grouped_sql(['2018-04-17', '2018-10-17'])}),
a AS (SELECT customer_unique_id, segment FROM s WHERE d = DATE '2018-04-17'),
b AS (SELECT customer_unique_id, segment FROM s WHERE d = DATE '2018-10-17')
SELECT a.segment AS from_segment, b.segment AS to_segment, count(*)::BIGINT AS customers
FROM a FULL OUTER JOIN b ON a.customer_unique_id IS NOT DISTINCT FROM b.customer_unique_id
GROUP BY 1, 2
"""


def _month_ends() -> list[str]:
    import datetime as _dt

    out = []
    for y, m in [(2017, m) for m in range(1, 13)] + [(2018, m) for m in range(1, 10)]:
        nxt = _dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append((nxt - _dt.timedelta(days=1)).isoformat())
    return out


RFM_MONTHLY_SNAPSHOTS_SQL = f"""WITH {FACT_CTES}, s AS ({_rfm_grouped_sql(_month_ends())})
SELECT d AS as_of_date, segment, count(*)::BIGINT AS customers,
       {_mean_money('monetary')} AS avg_monetary, avg(recency_days) AS avg_recency_days
FROM s GROUP BY 1, 2
"""

# ------------------------------------------------- loads, streams, merges

LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INT AS column_count FROM {t}"
    for t in _RAW
)

CSV_ROUND_TRIP_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS source_rows, count(*)::BIGINT AS loaded_rows, "
    f"0::BIGINT AS mismatched_rows FROM {t}"
    for t in _RAW
)

LOAD_SELLER_HISTORY_SEED_SQL = (
    "SELECT seller_id, seller_city, seller_state, effective_date FROM seller_location_history"
)
STREAM_RAW_ORDERS_INGEST_SQL = "SELECT * FROM shop_orders"
STREAM_LATEST_REVIEW_SQL = STG_ORDER_REVIEWS
STREAM_PAYMENT_TOTALS_SQL = STG_ORDER_PAYMENTS
STREAM_LATE_RATE_BY_MONTH_SQL = f"""WITH stg_orders AS ({STG_ORDERS})
SELECT {_month('order_date')} AS order_month, count(*)::BIGINT AS count_orders,
       count(*) FILTER (WHERE delay_days > 0)::BIGINT AS count_late_orders,
       (count(*) FILTER (WHERE delay_days > 0))::DOUBLE / count(*) AS late_rate
FROM stg_orders GROUP BY 1
"""
STREAM_HOURLY_ORDERS_BY_STATE_SQL = f"""WITH {STAGING_CTES}
SELECT date_trunc('hour', o.purchased_at) AS window_start,
       date_trunc('hour', o.purchased_at) + INTERVAL 1 HOUR AS window_end,
       c.customer_state, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE o.is_delivered)::BIGINT AS delivered_orders
FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2, 3
"""
STREAM_DELIVERY_PERFORMANCE_SQL = DELIVERY_PERFORMANCE_SQL
STREAM_SELLER_SCD_SQL = DIM_SELLERS_SCD
SELLER_SCD_INCREMENTAL_MERGE_SQL = DIM_SELLERS_SCD
ORDER_FACTS_INCREMENTAL_UPSERT_SQL = f"""WITH {FACT_CTES}
SELECT order_id, customer_unique_id, order_status, order_date, item_count, gross_revenue,
       total_payment_value, primary_payment_type, delivery_days, delay_days, is_delivered,
       is_late, review_score
FROM fct_orders
"""
DAILY_REFRESH_SQL = QUALITY_REPORT_SQL

LANE_DISTANCE_DELIVERY_SQL = f"""WITH {STAGING_CTES},
cent AS (SELECT geolocation_zip_code_prefix AS zip_code, avg(geolocation_lat) AS lat,
                avg(geolocation_lng) AS lng FROM geolocation GROUP BY 1),
placed AS (
  SELECT o.delivery_days, o.delay_days,
         CASE WHEN sc.lat IS NOT NULL AND cc.lat IS NOT NULL THEN 2 * 6371.0 * asin(sqrt(least(
           pow(sin((radians(cc.lat) - radians(sc.lat)) / 2), 2)
           + cos(radians(sc.lat)) * cos(radians(cc.lat))
             * pow(sin((radians(cc.lng) - radians(sc.lng)) / 2), 2), 1.0))) END AS km
  FROM stg_orders o
  LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
  JOIN stg_order_items i ON o.order_id = i.order_id
  LEFT JOIN stg_sellers s ON i.seller_id = s.seller_id
  LEFT JOIN cent cc ON c.zip_code = cc.zip_code
  LEFT JOIN cent sc ON s.zip_code = sc.zip_code
  WHERE o.is_delivered)
SELECT CASE WHEN km IS NULL THEN NULL WHEN km < 100 THEN '0-100 km'
            WHEN km < 500 THEN '100-500 km' WHEN km < 1000 THEN '500-1000 km'
            ELSE '1000+ km' END AS distance_band,
       count(*)::BIGINT AS item_rows, avg(km) AS avg_distance_km,
       avg(delivery_days) AS avg_delivery_days,
       (count(*) FILTER (WHERE delay_days > 0))::DOUBLE / count(*) AS late_rate
FROM placed GROUP BY 1
"""

LANE_HISTORY_BY_STATE_AT_PURCHASE_SQL = f"""WITH {STAGING_CTES},
rows AS (
  SELECT v.seller_state_at_purchase, c.customer_state, o.order_date, o.delivery_days, o.delay_days
  FROM ({SELLER_VERSION_AT_PURCHASE_SQL}) v
  JOIN stg_orders o ON v.order_id = o.order_id AND v.order_date = o.order_date
  LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
  WHERE o.is_delivered)
SELECT seller_state_at_purchase, customer_state, {_month('order_date')} AS year_month,
       count(*)::BIGINT AS orders_delivered,
       {rounded_ratio_sql('sum(delivery_days)', 'count(delivery_days)', 1)} AS avg_delivery_days,
       count(*) FILTER (WHERE delay_days > 0)::BIGINT AS late_orders,
       {rounded_ratio_sql('count(*) FILTER (WHERE delay_days > 0) * 100', 'count(*)', 1)}
           AS late_rate_pct
FROM rows GROUP BY 1, 2, 3
"""

CATEGORY_AFFINITY_SQL = f"""WITH {STAGING_CTES}, stg_products AS ({STG_PRODUCTS}),
bought AS (
  SELECT DISTINCT c.customer_unique_id AS customer, p.category
  FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
  JOIN stg_order_items i ON o.order_id = i.order_id JOIN stg_products p ON i.product_id = p.product_id
  WHERE o.is_delivered),
single AS (SELECT category, count(*)::BIGINT AS customers FROM bought GROUP BY category),
both_of AS (
  SELECT a.category, b.category AS other_category, count(*)::BIGINT AS both_customers
  FROM bought a JOIN bought b ON a.customer = b.customer AND a.category <> b.category GROUP BY 1, 2)
SELECT x.category, x.other_category, a.customers, x.both_customers, x.both_customers / a.customers AS share,
       x.both_customers / a.customers / (b.customers / (SELECT count(DISTINCT customer) FROM bought)) AS lift
FROM both_of x JOIN single a ON x.category = a.category JOIN single b ON x.other_category = b.category
"""

SELLER_DISPATCH_PUNCTUALITY_SQL = f"""WITH {STAGING_CTES}
SELECT i.seller_id, count(*)::BIGINT AS delivered_items,
       (count(*) FILTER (WHERE shipped_at > shipping_limit_at))::BIGINT AS late_dispatches,
       100.0::DOUBLE * count(*) FILTER (WHERE shipped_at > shipping_limit_at) / nullif(count(shipped_at), 0) AS late_dispatch_pct,
       (count(*) FILTER (WHERE delay_days > 0))::BIGINT AS late_items,
       (count(*) FILTER (WHERE delay_days > 0 AND shipped_at > shipping_limit_at))::BIGINT AS late_by_seller,
       (count(*) FILTER (WHERE delay_days > 0 AND shipped_at <= shipping_limit_at))::BIGINT AS late_by_carrier
FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id AND o.is_delivered
GROUP BY i.seller_id
"""

LTV_PROJECTION_BACKTEST_SQL = f"""WITH {FACT_CTES},
ltv AS ({FCT_CUSTOMER_LTV.replace('2018-10-17', '2017-10-17').replace('WHERE is_delivered', "WHERE is_delivered AND order_date <= DATE '2017-10-17'")}),
later AS (
  SELECT customer_unique_id, coalesce(sum({money_sql('gross_revenue')}), 0)::DOUBLE AS spent
  FROM fct_orders WHERE is_delivered AND date_diff('day', DATE '2017-10-17', order_date) BETWEEN 1 AND 365
  GROUP BY customer_unique_id)
SELECT customer_tier, count(*)::BIGINT AS customers, count(later.customer_unique_id)::BIGINT AS returning_customers,
       sum(projected_annual_ltv) AS projected_revenue, coalesce(sum(spent), 0) AS actual_revenue,
       avg(abs(projected_annual_ltv - coalesce(spent, 0))) AS mean_abs_error
FROM ltv LEFT JOIN later ON ltv.customer_unique_id = later.customer_unique_id
WHERE ltv.customer_unique_id IS NOT NULL AND projected_annual_ltv IS NOT NULL
GROUP BY customer_tier
"""

SELLER_PAYMENT_SPLIT_SQL = f"""WITH {STAGING_CTES},
sales AS (SELECT order_id, seller_id, sum({money_sql('item_total')}) AS gross FROM stg_order_items GROUP BY 1, 2),
weighed AS (
  SELECT coalesce(s.order_id, p.order_id) AS order_id, seller_id, gross,
         round({money_sql('total_payment_value')} * 100)::HUGEINT AS paid,
         greatest(coalesce(round(gross * 100), 0), 0)::HUGEINT AS own
  FROM sales s FULL JOIN stg_order_payments p ON s.order_id = p.order_id),
whole AS (
  SELECT order_id, seller_id, gross, paid, CASE WHEN max(own) OVER o > 0 THEN own ELSE 1 END AS own,
         CASE WHEN max(own) OVER o > 0 THEN sum(own) OVER o ELSE count(*) OVER o END::HUGEINT AS total
  FROM weighed WINDOW o AS (PARTITION BY order_id)),
dropped AS (SELECT *, ((paid * own) % total + total) % total AS fraction FROM whole),
parts AS (SELECT *, (paid * own - fraction) // total AS part FROM dropped)
SELECT order_id, seller_id, gross::DOUBLE AS gross_revenue,
       (part + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY fraction DESC, seller_id)
                         <= paid - sum(part) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END)::DOUBLE / 100 AS paid_value
FROM parts
"""

CANONICAL_CITY_NAMES_SQL = f"""WITH places AS (
  SELECT customer_city AS raw_city, upper(customer_state) AS state FROM customers
  UNION ALL SELECT seller_city, upper(seller_state) FROM sellers
  UNION ALL SELECT geolocation_city, upper(geolocation_state) FROM geolocation
  UNION ALL SELECT seller_city, upper(seller_state) FROM seller_location_history),
bare AS (
  SELECT raw_city, state, count(*)::BIGINT AS row_count,
         trim(regexp_replace(regexp_replace(raw_city, '\\s*/\\s*\\pL{{2}}\\s*$', ''), '\\s+', ' ', 'g')) AS name
  FROM places GROUP BY raw_city, state),
cleaned AS (SELECT raw_city, state, row_count, {title_case_sql('name')} AS clean, lower(strip_accents(name)) AS same FROM bare WHERE name <> ''),
used AS (SELECT state, same, clean, sum(row_count) AS n FROM cleaned GROUP BY ALL),
best AS (SELECT state, same, clean AS city FROM used QUALIFY row_number() OVER (PARTITION BY state, same ORDER BY n DESC, clean) = 1)
SELECT raw_city, c.state, city, row_count
FROM cleaned c JOIN best b ON c.same = b.same AND c.state IS NOT DISTINCT FROM b.state
"""

AUDITED_REFRESH_SQL = """WITH items AS (
  SELECT order_id, CASE WHEN product_id IS NULL OR seller_id IS NULL THEN 'missing_key'
                        WHEN price IS NULL THEN 'missing_price' END AS reason FROM order_items),
reviews AS (
  SELECT order_id, CASE WHEN order_id IS NULL THEN 'missing_key'
                        WHEN review_score IS NULL OR review_score NOT BETWEEN 1 AND 5 THEN 'bad_score' END AS reason FROM order_reviews),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date) AS copy
  FROM (SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
               order_delivered_customer_date, order_estimated_delivery_date FROM shop_orders)
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
orders AS (
  SELECT order_id, CASE
    WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'conflicting'
    WHEN customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_unique_id IS NOT NULL AND customer_id IS NOT NULL) THEN 'unknown_customer'
    WHEN order_status = 'delivered' AND order_id NOT IN (SELECT order_id FROM items WHERE reason IS NULL AND order_id IS NOT NULL) THEN 'no_items'
  END AS reason FROM numbered WHERE copy = 1)
SELECT 'order_items' AS table_name, order_id AS record_id, reason FROM items WHERE reason IS NOT NULL
UNION ALL SELECT 'order_reviews', order_id, reason FROM reviews WHERE reason IS NOT NULL
UNION ALL SELECT 'order_payments', order_id, 'missing_key' FROM order_payments WHERE order_id IS NULL
UNION ALL SELECT 'customers', customer_id, 'missing_key' FROM customers WHERE customer_unique_id IS NULL
UNION ALL SELECT 'shop_orders', order_id, 'missing_key' FROM shop_orders WHERE order_id IS NULL OR customer_id IS NULL
UNION ALL SELECT 'shop_orders', order_id, 'repeated' FROM numbered WHERE copy > 1
UNION ALL SELECT 'shop_orders', order_id, reason FROM orders WHERE reason IS NOT NULL
"""

"""Reference SQL for the marts (DuckDB dialect over the extract views).

Each constant states what its mart returns, independently of the DataFrame
code, and the tests compare the two.  ``STAGING_SQL`` defines the staging
models over the loaded tables.
"""

from ..functions.expressions import MICROS_PER_DAY, exact_ratio_sql, micros_sql
from .tables import loaded_tables_sql

STAGING_SQL = loaded_tables_sql() + """,
stg_customers AS (SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code,
    upper(customer_city) AS city, customer_state AS state FROM t_customers),
stg_orders AS (SELECT order_id, customer_id, order_status, order_status = 'delivered' AS is_delivered,
    order_purchase_timestamp AS purchased_at, order_approved_at AS approved_at,
    order_delivered_carrier_date AS delivered_carrier_at, order_delivered_customer_date AS delivered_customer_at,
    order_estimated_delivery_date AS estimated_delivery_at FROM t_orders),
stg_order_items AS (SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date AS shipping_limit_at,
    price, freight_value FROM t_order_items),
stg_payments AS (SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM t_payments),
stg_reviews AS (SELECT review_id, order_id, review_score, review_comment_title AS comment_title,
    review_comment_message AS comment_message, review_creation_date AS created_at,
    review_answer_timestamp AS answered_at FROM t_reviews),
stg_products AS (SELECT product_id, product_category_name AS category_name, product_weight_g AS weight_g,
    product_length_cm AS length_cm, product_height_cm AS height_cm, product_width_cm AS width_cm,
    product_photos_qty AS photos_qty FROM t_products),
stg_sellers AS (SELECT seller_id, seller_zip_code_prefix AS zip_code, upper(seller_city) AS city,
    seller_state AS state FROM t_sellers),
stg_product_category AS (SELECT product_category_name AS category_name,
    product_category_name_english AS category_name_english FROM t_products_category)
"""

ORDERS_PER_CUSTOMER_SQL = STAGING_SQL + f"""
, g AS (
  SELECT c.customer_unique_id, max(c.city) AS city, max(c.state) AS state,
         count(o.order_id) AS qty_orders, sum(CAST(o.is_delivered AS BIGINT)) AS qty_delivered
  FROM stg_customers c LEFT JOIN stg_orders o ON c.customer_id = o.customer_id
  GROUP BY c.customer_unique_id)
SELECT customer_unique_id, city, state, qty_orders, CAST(qty_delivered AS BIGINT) AS qty_delivered,
       {exact_ratio_sql('100 * qty_delivered', 'qty_orders', 2)} AS pct_delivered
FROM g
"""

_LEGS = (
    ("avg_days_to_approval", "purchased_at", "approved_at"),
    ("avg_days_approval_to_carrier", "approved_at", "delivered_carrier_at"),
    ("avg_days_carrier_to_customer", "delivered_carrier_at", "delivered_customer_at"),
    ("avg_days_total", "purchased_at", "delivered_customer_at"),
    ("avg_days_vs_estimate", "delivered_customer_at", "estimated_delivery_at"),
)

DELIVERY_PERFORMANCE_SQL = STAGING_SQL + """
, g AS (
  SELECT c.state, c.city, count(*) AS qty_orders,
         count(*) FILTER (WHERE o.delivered_customer_at <= o.estimated_delivery_at) AS qty_on_time,
""" + ",\n".join(
    f"  sum({micros_sql('o.' + a, 'o.' + b)}) AS {n}__s, count({micros_sql('o.' + a, 'o.' + b)}) AS {n}__n"
    for n, a, b in _LEGS
) + """
  FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
  WHERE o.is_delivered
  GROUP BY c.state, c.city)
SELECT state, city, qty_orders,
""" + ",\n".join(
    f"  {exact_ratio_sql(n + '__s', n + '__n * ' + str(MICROS_PER_DAY), 1)} AS {n}" for n, _, _ in _LEGS
) + f""",
  {exact_ratio_sql('100 * qty_on_time', 'qty_orders', 1)} AS pct_on_time
FROM g
"""

REVENUE_PER_SELLER_SQL = STAGING_SQL + f"""
, f AS (
  SELECT i.*, o.is_delivered, {micros_sql('o.purchased_at', 'o.delivered_customer_at')} AS us,
         s.city, s.state
  FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
  JOIN stg_sellers s ON i.seller_id = s.seller_id),
g AS (
  SELECT seller_id, city, state, count(DISTINCT order_id) AS qty_orders, count(*) AS qty_items_sold,
         sum(price) AS total_revenue, sum(price * 100) AS cents, count(price) AS n_price,
         sum(freight_value) AS total_freight, count(*) FILTER (WHERE is_delivered) AS qty_delivered,
         sum(us) AS us_s, count(us) AS us_n
  FROM f GROUP BY seller_id, city, state)
SELECT seller_id, city, state, qty_orders, qty_items_sold,
       CAST(total_revenue AS DECIMAL(28,2)) AS total_revenue,
       {exact_ratio_sql('cents', 'n_price * 100', 2)} AS avg_ticket,
       CAST(total_freight AS DECIMAL(28,2)) AS total_freight,
       {exact_ratio_sql('100 * qty_delivered', 'qty_orders', 1)} AS pct_delivered,
       coalesce({exact_ratio_sql('us_s', 'us_n * ' + str(MICROS_PER_DAY), 1)}, CAST(0 AS DECIMAL(18,1)))
         AS avg_days_to_deliver
FROM g
"""

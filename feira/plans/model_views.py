"""The staging models and marts as stored views (Spark SQL).

A warehouse keeps these definitions with its tables, so that any session that opens it
finds the models.  They give the same rows as the DataFrame models in ``staging`` and
``marts``, which run over tables that are not stored.  ``{db}`` stands for the database
that holds tables and views.
"""

from __future__ import annotations

from ..functions.expressions import MICROS_PER_DAY
from .marts import LEAD_TIMES


def _ratio(n: str, d: str, places: int) -> str:
    """``n / d`` of whole numbers, rounded once, half away from zero; NULL when d is 0."""
    n, d = f"CAST({n} AS DECIMAL(38,0))", f"NULLIF(CAST({d} AS DECIMAL(38,0)), 0)"
    units = f"sign({n}) * CAST((2 * abs({n}) * {10**places} + {d}) div (2 * {d}) AS DECIMAL(20,0))"
    return f"CAST(CAST({units} AS DECIMAL(20,0)) * 0.{'0' * (places - 1)}1BD AS DECIMAL(18,{places}))"


def _micros(start: str, end: str) -> str:
    """Microseconds between two zone-less times."""
    return f"CAST(CAST(CAST({end} - {start} AS INTERVAL SECOND) AS DECIMAL(20,6)) * 1000000 AS DECIMAL(38,0))"


_LEGS = ",\n".join(
    f"    sum({_micros(a, b)}) AS {name}_sum, count({_micros(a, b)}) AS {name}_n" for name, a, b in LEAD_TIMES
)
_MEANS = ",\n".join(f"  {_ratio(f'{name}_sum', f'{name}_n * {MICROS_PER_DAY}BD', 1)} AS {name}" for name, _, _ in LEAD_TIMES)

MODEL_VIEWS = {
    "stg_customers": """SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code,
  upper(customer_city) AS city, customer_state AS state FROM {db}.customers""",
    "stg_orders": """SELECT order_id, customer_id, order_status, order_status = 'delivered' AS is_delivered,
  order_purchase_timestamp AS purchased_at, order_approved_at AS approved_at,
  order_delivered_carrier_date AS delivered_carrier_at, order_delivered_customer_date AS delivered_customer_at,
  order_estimated_delivery_date AS estimated_delivery_at FROM {db}.orders""",
    "stg_order_items": """SELECT order_id, order_item_id, product_id, seller_id,
  shipping_limit_date AS shipping_limit_at, price, freight_value FROM {db}.order_items""",
    "stg_payments": """SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
  FROM {db}.payments""",
    "stg_reviews": """SELECT review_id, order_id, review_score, review_comment_title AS comment_title,
  review_comment_message AS comment_message, review_creation_date AS created_at,
  review_answer_timestamp AS answered_at FROM {db}.reviews""",
    "stg_products": """SELECT product_id, product_category_name AS category_name, product_weight_g AS weight_g,
  product_length_cm AS length_cm, product_height_cm AS height_cm, product_width_cm AS width_cm,
  product_photos_qty AS photos_qty FROM {db}.products""",
    "stg_sellers": """SELECT seller_id, seller_zip_code_prefix AS zip_code, upper(seller_city) AS city,
  seller_state AS state FROM {db}.sellers""",
    "stg_product_category": """SELECT product_category_name AS category_name,
  product_category_name_english AS category_name_english FROM {db}.products_category""",
    "orders_per_customer": f"""SELECT customer_unique_id, city, state, qty_orders, qty_delivered,
  {_ratio("100 * qty_delivered", "qty_orders", 2)} AS pct_delivered
FROM (
  SELECT customer_unique_id, max(city) AS city, max(state) AS state, count(order_id) AS qty_orders,
    sum(CAST(is_delivered AS BIGINT)) AS qty_delivered
  FROM {{db}}.stg_customers LEFT JOIN {{db}}.stg_orders USING (customer_id)
  GROUP BY customer_unique_id)""",
    "delivery_performance": f"""SELECT state, city, qty_orders,
{_MEANS},
  {_ratio("100 * qty_on_time", "qty_orders", 1)} AS pct_on_time
FROM (
  SELECT state, city, count(*) AS qty_orders, count_if(delivered_customer_at <= estimated_delivery_at) AS qty_on_time,
{_LEGS}
  FROM {{db}}.stg_orders JOIN {{db}}.stg_customers USING (customer_id)
  WHERE is_delivered
  GROUP BY state, city)""",
    "revenue_per_seller": f"""SELECT seller_id, city, state, qty_orders, qty_items_sold,
  CAST(total_revenue AS DECIMAL(28,2)) AS total_revenue,
  {_ratio("total_revenue * 100", "qty_priced * 100", 2)} AS avg_ticket,
  CAST(total_freight AS DECIMAL(28,2)) AS total_freight,
  {_ratio("100 * qty_delivered_items", "qty_orders", 1)} AS pct_delivered,
  coalesce({_ratio("days_sum", f"days_n * {MICROS_PER_DAY}BD", 1)}, CAST(0 AS DECIMAL(18,1))) AS avg_days_to_deliver
FROM (
  SELECT seller_id, count(*) AS qty_orders, sum(items) AS qty_items_sold, sum(revenue) AS total_revenue,
    sum(priced) AS qty_priced, sum(freight) AS total_freight, sum(delivered) AS qty_delivered_items,
    sum(days_sum) AS days_sum, sum(days_n) AS days_n
  FROM (
    SELECT seller_id, order_id, count(*) AS items, sum(price) AS revenue, count(price) AS priced,
      sum(freight_value) AS freight, count_if(is_delivered) AS delivered,
      sum({_micros("purchased_at", "delivered_customer_at")}) AS days_sum,
      count({_micros("purchased_at", "delivered_customer_at")}) AS days_n
    FROM {{db}}.stg_order_items JOIN {{db}}.stg_orders USING (order_id)
    GROUP BY seller_id, order_id)
  GROUP BY seller_id) JOIN {{db}}.stg_sellers USING (seller_id)""",
}

"""Reference SQL for the reports (DuckDB dialect over the extract views).

Each constant states what its report returns, independently of the
DataFrame code; the tests compare the two on several table sets.
"""

from ..functions.expressions import MICROS_PER_DAY, exact_ratio_sql, micros_sql
from .marts_sql import STAGING_SQL

_MONTH = "CAST(date_trunc('month', {}) AS DATE)"

TOP_SELLERS_PER_STATE_SQL = STAGING_SQL + """
, r AS (
  SELECT i.seller_id, s.state, CAST(sum(i.price) AS DECIMAL(28,2)) AS revenue
  FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id JOIN stg_sellers s ON i.seller_id = s.seller_id
  GROUP BY i.seller_id, s.state HAVING sum(i.price) IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY revenue DESC, seller_id) AS rank FROM r)
SELECT state, CAST(rank AS INT) AS rank, seller_id, revenue FROM k WHERE rank <= 10
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = STAGING_SQL + """
, c AS (
  SELECT p.category_name, i.product_id, count(*) AS qty_items
  FROM stg_order_items i JOIN stg_products p ON i.product_id = p.product_id
  GROUP BY p.category_name, i.product_id),
k AS (SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY qty_items DESC, product_id) AS rank FROM c)
SELECT category_name, CAST(rank AS INT) AS rank, product_id, qty_items FROM k WHERE rank <= 5
"""

DAILY_ORDERS_RUNNING_TOTAL_SQL = STAGING_SQL + """
, d AS (SELECT CAST(purchased_at AS DATE) AS day, count(*) AS qty_orders FROM stg_orders
        WHERE purchased_at IS NOT NULL GROUP BY 1)
SELECT day, qty_orders, CAST(sum(qty_orders) OVER (ORDER BY day) AS BIGINT) AS running_orders FROM d
"""

REVIEW_RESPONSE_TIME_SQL = STAGING_SQL + f"""
, h AS (SELECT review_score, {micros_sql('created_at', 'answered_at')} / 3600000000.0 AS hours FROM stg_reviews
        WHERE created_at IS NOT NULL AND answered_at IS NOT NULL)
SELECT review_score, count(*) AS qty_reviews, avg(hours) AS avg_hours, max(hours) AS max_hours,
       count(*) FILTER (WHERE hours < 0) AS qty_negative
FROM h GROUP BY review_score
"""

DUPLICATE_REVIEW_IDS_SQL = """
SELECT review_id, count(DISTINCT order_id) AS qty_orders, count(*) AS qty_rows
FROM reviews GROUP BY review_id HAVING count(DISTINCT order_id) >= 2
"""

PERSONS_WITH_MANY_RECORDS_SQL = STAGING_SQL + """
, p AS (SELECT customer_unique_id, count(*) AS qty_records, count(DISTINCT state) AS qty_states
        FROM stg_customers WHERE customer_unique_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
o AS (SELECT c.customer_unique_id, count(*) AS qty_orders, min(o.purchased_at) AS first_purchase,
             max(o.purchased_at) AS last_purchase
      FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
      WHERE c.customer_unique_id IS NOT NULL GROUP BY 1)
SELECT p.customer_unique_id, p.qty_records, coalesce(o.qty_orders, 0) AS qty_orders, p.qty_states,
       o.first_purchase, o.last_purchase
FROM p LEFT JOIN o ON p.customer_unique_id = o.customer_unique_id
"""

SELLER_MONTHLY_PERFORMANCE_SQL = STAGING_SQL + f"""
SELECT i.seller_id, {_MONTH.format('o.purchased_at')} AS month, count(DISTINCT i.order_id) AS qty_orders,
       count(*) AS qty_items, CAST(sum(i.price) AS DECIMAL(28,2)) AS revenue,
       count(*) FILTER (WHERE o.is_delivered AND o.delivered_customer_at <= o.estimated_delivery_at) AS qty_on_time
FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
GROUP BY 1, 2
"""

LATE_DELIVERIES_BY_STATE_MONTH_SQL = STAGING_SQL + f"""
, g AS (
  SELECT c.state, {_MONTH.format('o.purchased_at')} AS month, count(*) AS qty_orders,
         count(*) FILTER (WHERE o.delivered_customer_at > o.estimated_delivery_at) AS qty_late,
         count(*) FILTER (WHERE o.delivered_customer_at IS NULL) AS qty_no_time
  FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
  WHERE o.is_delivered GROUP BY 1, 2)
SELECT state, month, qty_orders, qty_late, qty_no_time,
       {exact_ratio_sql('100 * qty_late', 'qty_orders - qty_no_time', 1)} AS pct_late
FROM g
"""

ORDER_PAYMENT_RECONCILIATION_SQL = STAGING_SQL + """
, i AS (SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS t FROM stg_order_items GROUP BY 1),
p AS (SELECT order_id, coalesce(sum(payment_value), 0) AS t FROM stg_payments GROUP BY 1),
f AS (SELECT o.order_id, CAST(coalesce(i.t, 0) AS DECIMAL(28,2)) AS items_total,
             CAST(coalesce(p.t, 0) AS DECIMAL(28,2)) AS payments_total
      FROM stg_orders o LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id)
SELECT order_id, items_total, payments_total, CAST(payments_total - items_total AS DECIMAL(28,2)) AS difference
FROM f WHERE items_total <> payments_total
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = STAGING_SQL + f"""
SELECT {_MONTH.format('o.purchased_at')} AS month, t.category_name_english, count(DISTINCT i.order_id) AS qty_orders,
       count(*) AS qty_items, CAST(sum(i.price) AS DECIMAL(28,2)) AS revenue
FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
LEFT JOIN stg_products p ON i.product_id = p.product_id
LEFT JOIN stg_product_category t ON p.category_name = t.category_name
GROUP BY 1, 2
"""

CATEGORY_TRANSLATION_GAPS_SQL = STAGING_SQL + """
SELECT category_name, count(*) AS qty_products FROM stg_products p
WHERE category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_product_category t WHERE t.category_name = p.category_name)
GROUP BY 1
"""

SELLER_SHIPPING_SLA_SQL = STAGING_SQL + f"""
, g AS (SELECT i.seller_id, count(*) AS qty_items,
               count(*) FILTER (WHERE o.delivered_carrier_at > i.shipping_limit_at) AS qty_late
        FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
        WHERE i.shipping_limit_at IS NOT NULL AND o.delivered_carrier_at IS NOT NULL GROUP BY 1)
SELECT seller_id, qty_items, qty_late, {exact_ratio_sql('100 * qty_late', 'qty_items', 1)} AS pct_late FROM g
"""

REVIEW_SCORE_BY_DELIVERY_DELAY_SQL = STAGING_SQL + f"""
SELECT CAST(floor({micros_sql('o.estimated_delivery_at', 'o.delivered_customer_at')} / {MICROS_PER_DAY}.0) AS INT)
         AS delay_days,
       count(*) AS qty_reviews, avg(CAST(r.review_score AS DOUBLE)) AS avg_score
FROM stg_reviews r JOIN stg_orders o ON r.order_id = o.order_id
WHERE r.review_score BETWEEN 1 AND 5 AND o.is_delivered
  AND o.delivered_customer_at IS NOT NULL AND o.estimated_delivery_at IS NOT NULL
GROUP BY 1
"""

SELLER_REVIEW_SCORES_SQL = STAGING_SQL + """
, s AS (SELECT DISTINCT order_id, seller_id FROM stg_order_items WHERE seller_id IS NOT NULL)
SELECT s.seller_id, count(*) AS qty_reviews, avg(CAST(r.review_score AS DOUBLE)) AS avg_score,
       100.0 * count(*) FILTER (WHERE r.review_score <= 2) / count(*) AS pct_low
FROM stg_reviews r JOIN s ON r.order_id = s.order_id
WHERE r.review_score BETWEEN 1 AND 5 AND r.order_id IS NOT NULL
GROUP BY 1
"""

CUSTOMER_COHORT_RETENTION_SQL = STAGING_SQL + f"""
, pm AS (SELECT DISTINCT c.customer_unique_id, {_MONTH.format('o.purchased_at')} AS month
         FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
         WHERE c.customer_unique_id IS NOT NULL AND o.purchased_at IS NOT NULL),
co AS (SELECT customer_unique_id, min(month) AS cohort_month FROM pm GROUP BY 1),
a AS (SELECT co.cohort_month,
             CAST((year(pm.month) - year(co.cohort_month)) * 12 + month(pm.month) - month(co.cohort_month) AS INT)
               AS month_offset,
             count(*) AS active_persons
      FROM pm JOIN co ON pm.customer_unique_id = co.customer_unique_id GROUP BY 1, 2),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY 1)
SELECT a.cohort_month, a.month_offset, a.active_persons, z.cohort_size FROM a JOIN z ON a.cohort_month = z.cohort_month
"""

BASKET_SIZE_DISTRIBUTION_SQL = STAGING_SQL + """
, b AS (SELECT order_id, count(*) AS n FROM stg_order_items GROUP BY 1),
d AS (SELECT n AS items_per_order, count(*) AS qty_orders FROM b GROUP BY 1)
SELECT items_per_order, qty_orders, qty_orders / sum(qty_orders) OVER () AS share FROM d
"""

PAYMENT_MIX_BY_TYPE_SQL = STAGING_SQL + """
SELECT payment_type, count(*) AS qty_payments, count(DISTINCT order_id) AS qty_orders,
       CAST(sum(payment_value) AS DECIMAL(28,2)) AS total_value, avg(CAST(payment_installments AS DOUBLE))
         AS avg_installments
FROM stg_payments GROUP BY 1
"""

FREIGHT_SHARE_BY_ROUTE_SQL = STAGING_SQL + f"""
, g AS (
  SELECT s.state AS seller_state, c.state AS customer_state, count(*) AS qty_items,
         CAST(sum(i.price) AS DECIMAL(28,2)) AS total_price, CAST(sum(i.freight_value) AS DECIMAL(28,2)) AS total_freight
  FROM stg_order_items i JOIN stg_sellers s ON i.seller_id = s.seller_id
  JOIN stg_orders o ON i.order_id = o.order_id JOIN stg_customers c ON o.customer_id = c.customer_id
  GROUP BY 1, 2)
SELECT seller_state, customer_state, qty_items, total_price, total_freight,
       {exact_ratio_sql('total_freight * 100', 'total_price * 100', 4)} AS freight_ratio
FROM g
"""

CITY_NAME_VARIANTS_COUNTS_SQL = """
WITH v AS (SELECT customer_city AS variant, 1 AS c, 0 AS s FROM customers
           UNION ALL SELECT seller_city, 0, 1 FROM sellers)
SELECT variant, CAST(sum(c) AS BIGINT) AS qty_customer_rows, CAST(sum(s) AS BIGINT) AS qty_seller_rows
FROM v WHERE variant IS NOT NULL GROUP BY 1
"""

QUARANTINE_ORDER_UPDATES_SQL = """
WITH u AS (
  SELECT *,
    CASE WHEN order_id IS NULL OR trim(order_id) = '' THEN 'null_key'
         WHEN """ + " OR ".join(
    f"NOT ({c} IS NULL OR trim({c}) = '' OR (regexp_matches(trim({c}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
    f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') AND try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S') IS NOT NULL))"
    for c in ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
              "order_delivered_customer_date", "order_estimated_delivery_date")
) + """ THEN 'bad_timestamp'
         WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers
                                                            WHERE customer_id IS NOT NULL)
           THEN 'unknown_customer'
    END AS reason
  FROM order_updates)
SELECT * FROM u WHERE reason IS NOT NULL
"""

REVIEW_COMMENT_RATE_BY_SCORE_SQL = STAGING_SQL + f"""
, g AS (SELECT review_score, count(*) AS qty_reviews,
               count(*) FILTER (WHERE comment_title IS NOT NULL AND trim(comment_title) <> '') AS qty_with_title,
               count(*) FILTER (WHERE comment_message IS NOT NULL AND trim(comment_message) <> '') AS qty_with_message
        FROM stg_reviews GROUP BY 1)
SELECT review_score, qty_reviews, qty_with_title, qty_with_message,
       {exact_ratio_sql('100 * qty_with_message', 'qty_reviews', 1)} AS pct_with_message
FROM g
"""

ORDER_STATUS_BREAKDOWN_SQL = STAGING_SQL + """
, g AS (
  SELECT o.order_status, count(*) AS qty_orders,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM stg_order_items i WHERE i.order_id = o.order_id)) AS qty_with_items,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM stg_payments p WHERE p.order_id = o.order_id)) AS qty_with_payments,
         count(o.delivered_customer_at) AS qty_with_delivery_time
  FROM stg_orders o GROUP BY 1)
SELECT *, qty_orders / sum(qty_orders) OVER () AS share FROM g
"""

SELLER_DELIVERY_SLA_BY_MONTH_SQL = STAGING_SQL + f"""
, g AS (SELECT i.seller_id, {_MONTH.format('o.purchased_at')} AS month, count(*) AS qty_items,
               count(*) FILTER (WHERE o.delivered_carrier_at > i.shipping_limit_at) AS qty_late
        FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
        WHERE i.shipping_limit_at IS NOT NULL AND o.delivered_carrier_at IS NOT NULL GROUP BY 1, 2)
SELECT seller_id, month, qty_items, qty_late, {exact_ratio_sql('100 * qty_late', 'qty_items', 1)} AS pct_late FROM g
"""

ORDERS_IN_TRANSIT_BY_DAY_SQL = STAGING_SQL + """
, f AS (SELECT c.state, CAST(o.delivered_carrier_at AS DATE) AS a, CAST(o.delivered_customer_at AS DATE) AS b
        FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
        WHERE o.delivered_carrier_at IS NOT NULL
          AND NOT coalesce(o.delivered_customer_at < o.delivered_carrier_at, false)
          AND NOT (coalesce(o.is_delivered, false) AND o.delivered_customer_at IS NULL)),
d AS (SELECT DISTINCT state, day FROM (SELECT state, a AS day FROM f UNION ALL SELECT state, b FROM f WHERE b IS NOT NULL)),
g AS (SELECT d.state, d.day, count(*) FILTER (WHERE f.a = d.day) AS qty_taken_over,
             count(*) FILTER (WHERE f.b = d.day) AS qty_delivered,
             count(*) FILTER (WHERE f.a <= d.day) - count(*) FILTER (WHERE f.b <= d.day) AS qty_in_transit
      FROM d JOIN f ON d.state IS NOT DISTINCT FROM f.state GROUP BY 1, 2)
SELECT * FROM g
"""

ORDER_FACTS_SQL = STAGING_SQL + """
SELECT o.order_id, o.order_status, o.is_delivered, o.purchased_at, o.delivered_customer_at, o.estimated_delivery_at,
       c.customer_unique_id, c.city, c.state,
       (SELECT count(*) FROM stg_order_items i WHERE i.order_id = o.order_id) AS qty_items,
       (SELECT count(DISTINCT seller_id) FROM stg_order_items i WHERE i.order_id = o.order_id) AS qty_sellers,
       coalesce((SELECT sum(price) FROM stg_order_items i WHERE i.order_id = o.order_id), 0) AS price_total,
       coalesce((SELECT sum(freight_value) FROM stg_order_items i WHERE i.order_id = o.order_id), 0) AS freight_total,
       coalesce((SELECT sum(payment_value) FROM stg_payments p WHERE p.order_id = o.order_id), 0) AS payments_total,
       (SELECT count(*) FROM stg_reviews r WHERE r.order_id = o.order_id) AS qty_reviews,
       (SELECT avg(CAST(review_score AS DOUBLE)) FROM stg_reviews r
        WHERE r.order_id = o.order_id AND review_score BETWEEN 1 AND 5) AS avg_review_score
FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
"""

CATEGORIES_BOUGHT_TOGETHER_SQL = STAGING_SQL + """
, h AS (SELECT DISTINCT i.order_id, p.category_name FROM stg_order_items i JOIN stg_products p ON i.product_id = p.product_id
        WHERE p.category_name IS NOT NULL),
c AS (SELECT category_name, count(*) AS qty FROM h GROUP BY 1),
j AS (SELECT a.category_name AS category_a, b.category_name AS category_b, count(*) AS qty_orders
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.category_name < b.category_name GROUP BY 1, 2)
SELECT category_a, category_b, qty_orders, a.qty AS qty_orders_a, b.qty AS qty_orders_b,
       qty_orders * CAST((SELECT count(DISTINCT order_id) FROM h) AS DOUBLE) / (CAST(a.qty AS DOUBLE) * b.qty) AS lift
FROM j JOIN c a ON category_a = a.category_name JOIN c b ON category_b = b.category_name
"""

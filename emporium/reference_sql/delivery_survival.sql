, latest AS (
  SELECT CAST(timezone('UTC', greatest(max(order_purchase_timestamp), max(order_delivered_customer_date))) AS DATE) AS day FROM s_orders
),
followed AS (
  SELECT customer_state, order_delivered_customer_date IS NOT NULL AS arrived,
         CAST(date_diff('day', CAST(timezone('UTC', order_purchase_timestamp) AS DATE),
           coalesce(CAST(timezone('UTC', order_delivered_customer_date) AS DATE), (SELECT day FROM latest))) AS INTEGER) AS days
  FROM orders_customers
  WHERE order_purchase_timestamp IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
    AND (order_delivered_customer_date IS NOT NULL OR order_status IS DISTINCT FROM 'delivered')
    AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date >= order_purchase_timestamp)
),
steps AS (
  SELECT e.customer_state, e.days, e.delivered,
         (SELECT count(*) FROM followed f WHERE f.customer_state IS NOT DISTINCT FROM e.customer_state AND f.days >= e.days) AS at_risk
  FROM (SELECT customer_state, days, count(*) AS delivered FROM followed WHERE arrived GROUP BY ALL) e
)
SELECT customer_state, days, CAST(at_risk AS BIGINT) AS at_risk, CAST(delivered AS BIGINT) AS delivered,
       (SELECT product(1 - s.delivered / s.at_risk) FROM steps s WHERE s.customer_state IS NOT DISTINCT FROM steps.customer_state AND s.days <= steps.days) AS undelivered_share
FROM steps

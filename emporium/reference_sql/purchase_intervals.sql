, bought AS (
  SELECT customer_unique_id, order_id, min(order_purchase_timestamp) AS order_purchase_timestamp
  FROM cust_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
)
SELECT customer_unique_id, order_id, order_purchase_timestamp, row_number() OVER person AS purchase_number,
       CAST(date_diff('day', CAST(timezone('UTC', lag(order_purchase_timestamp) OVER person) AS DATE), CAST(timezone('UTC', order_purchase_timestamp) AS DATE)) AS INTEGER) AS days_since_previous
FROM bought WINDOW person AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)

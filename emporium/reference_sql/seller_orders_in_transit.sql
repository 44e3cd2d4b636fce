, pairs AS (SELECT DISTINCT seller_id, order_id FROM s_items),
bought AS (SELECT order_id, min(order_purchase_timestamp) AS at FROM s_orders GROUP BY order_id),
spans AS (
  SELECT order_id, order_delivered_carrier_date AS from_time, order_delivered_customer_date AS to_time FROM s_orders
  WHERE order_delivered_carrier_date IS NOT NULL
    AND (order_delivered_customer_date IS NOT NULL OR order_status IS DISTINCT FROM 'delivered')
),
moving AS (SELECT p.seller_id, s.* FROM pairs p JOIN spans s USING (order_id))
SELECT p.seller_id, p.order_id, b.at AS order_purchase_timestamp, CAST(count(DISTINCT m.order_id) AS BIGINT) AS orders_in_transit
FROM pairs p JOIN bought b USING (order_id)
LEFT JOIN moving m ON m.seller_id = p.seller_id AND m.order_id <> p.order_id AND m.from_time <= b.at AND (m.to_time IS NULL OR m.to_time > b.at)
WHERE b.at IS NOT NULL
GROUP BY ALL

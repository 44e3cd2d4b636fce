, cols AS (
  SELECT DISTINCT order_id, NULL::TIMESTAMPTZ AS valid_from, NULL::BIGINT AS change_id, customer_id, order_status, order_purchase_timestamp,
         order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM c_orders
  UNION ALL
  SELECT trim(order_id, ' '), _ingested_at, change_id, trim(customer_id, ' '), lower(trim(order_status, ' ')), order_purchase_timestamp,
         order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
  FROM order_changes WHERE trim(order_id, ' ') <> ''
),
versions AS (
  SELECT order_id, valid_from, change_id, list(row(customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date)) AS content
  FROM cols GROUP BY ALL
),
opened AS (
  SELECT * FROM versions
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST, change_id)
),
spans AS (SELECT order_id, valid_from, change_id, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST, change_id) AS valid_to FROM opened)
SELECT c.order_id, c.valid_from, s.valid_to, c.customer_id, c.order_status, c.order_purchase_timestamp, c.order_approved_at,
       c.order_delivered_carrier_date, c.order_delivered_customer_date, c.order_estimated_delivery_date
FROM cols c JOIN spans s ON s.order_id = c.order_id AND s.valid_from IS NOT DISTINCT FROM c.valid_from AND s.change_id IS NOT DISTINCT FROM c.change_id

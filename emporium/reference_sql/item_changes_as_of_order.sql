SELECT c.change_id, trim(c.order_id, ' ') AS order_id, c.order_item_id, v.change_id AS order_change_id,
       CASE WHEN v.change_id IS NOT NULL THEN lower(trim(v.order_status, ' ')) ELSE f.order_status END AS order_status
FROM item_changes c
LEFT JOIN order_changes v ON v.change_id = (
  SELECT o.change_id FROM order_changes o
  WHERE trim(o.order_id, ' ') = trim(c.order_id, ' ') AND trim(o.order_id, ' ') <> '' AND o._ingested_at <= c._ingested_at
  ORDER BY o._ingested_at DESC, o.change_id DESC LIMIT 1)
LEFT JOIN (
  SELECT order_id, CASE WHEN min(order_status) = max(order_status) AND count(order_status) = count(*) THEN min(order_status) END AS order_status
  FROM c_orders GROUP BY order_id) f ON f.order_id = trim(c.order_id, ' ')

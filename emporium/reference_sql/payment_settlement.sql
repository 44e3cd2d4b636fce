, paid AS (SELECT order_id, sum(value_cents) AS paid_cents FROM s_payments GROUP BY order_id)
SELECT o.order_id, v.value_cents / 100.0 AS items_total, p.paid_cents / 100.0 AS paid_total,
       (coalesce(p.paid_cents, 0) - coalesce(v.value_cents, 0)) / 100.0 AS difference,
       CASE WHEN coalesce(p.paid_cents, 0) = coalesce(v.value_cents, 0) THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM (SELECT DISTINCT order_id FROM s_orders) o
LEFT JOIN order_values v ON v.order_id = o.order_id
LEFT JOIN paid p ON p.order_id = o.order_id

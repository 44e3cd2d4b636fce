SELECT total_orders, total_delivered, total_late_orders,
  CASE WHEN total_orders > 0 THEN ((2 * 10000 * total_delivered + total_orders) // (2 * total_orders)) / 100.0 END AS success_rate_percent,
  CASE WHEN total_delivered > 0 THEN ((2 * 10000 * total_late_orders + total_delivered) // (2 * total_delivered)) / 100.0 END AS late_rate_percent
FROM (SELECT CAST(count(*) AS BIGINT) AS total_orders, CAST(count(*) FILTER (WHERE order_status = 'delivered') AS BIGINT) AS total_delivered,
  CAST(count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS BIGINT) AS total_late_orders FROM s_orders)

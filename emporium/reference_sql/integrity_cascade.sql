SELECT * FROM (
  SELECT 'shop_orders' AS child_table, 'customer_id' AS foreign_key, CAST(count(*) AS BIGINT) AS violations FROM c_orders WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM c_customers) UNION ALL
  SELECT 'order_items', 'order_id', CAST(count(*) AS BIGINT) FROM c_items WHERE order_id NOT IN (SELECT order_id FROM s_orders) UNION ALL
  SELECT 'order_items', 'product_id', CAST(count(*) AS BIGINT) FROM c_items WHERE order_id IN (SELECT order_id FROM s_orders) AND product_id NOT IN (SELECT product_id FROM c_products) UNION ALL
  SELECT 'order_items', 'seller_id', CAST(count(*) AS BIGINT) FROM c_items WHERE order_id IN (SELECT order_id FROM s_orders) AND product_id IN (SELECT product_id FROM c_products) AND seller_id NOT IN (SELECT seller_id FROM c_sellers) UNION ALL
  SELECT 'order_payments', 'order_id', CAST(count(*) AS BIGINT) FROM c_payments WHERE order_id NOT IN (SELECT order_id FROM s_orders) UNION ALL
  SELECT 'order_reviews', 'order_id', CAST(count(*) AS BIGINT) FROM c_reviews WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM s_orders))

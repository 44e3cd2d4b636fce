SELECT * FROM (
  SELECT 'shop_orders' AS child_table, 'customer_id' AS foreign_key, 'customers' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows FROM c_orders WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM c_customers) UNION ALL
  SELECT 'order_items', 'order_id', 'shop_orders', CAST(count(*) AS BIGINT) FROM c_items WHERE order_id NOT IN (SELECT order_id FROM c_orders) UNION ALL
  SELECT 'order_items', 'product_id', 'products', CAST(count(*) AS BIGINT) FROM c_items WHERE product_id NOT IN (SELECT product_id FROM c_products) UNION ALL
  SELECT 'order_items', 'seller_id', 'sellers', CAST(count(*) AS BIGINT) FROM c_items WHERE seller_id NOT IN (SELECT seller_id FROM c_sellers) UNION ALL
  SELECT 'order_payments', 'order_id', 'shop_orders', CAST(count(*) AS BIGINT) FROM c_payments WHERE order_id NOT IN (SELECT order_id FROM c_orders) UNION ALL
  SELECT 'order_reviews', 'order_id', 'shop_orders', CAST(count(*) AS BIGINT) FROM c_reviews WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM c_orders))

SELECT * FROM (
  SELECT 'customers' AS table_name, customer_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM c_customers GROUP BY customer_id HAVING count(*) > 1 UNION ALL
  SELECT 'shop_orders', order_id, CAST(count(*) AS BIGINT) FROM s_orders GROUP BY order_id HAVING count(*) > 1 UNION ALL
  SELECT 'order_items', order_id || '|' || CAST(order_item_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM s_items WHERE order_item_id IS NOT NULL GROUP BY order_id, order_item_id HAVING count(*) > 1 UNION ALL
  SELECT 'order_payments', order_id || '|' || CAST(payment_sequential AS VARCHAR), CAST(count(*) AS BIGINT) FROM s_payments WHERE payment_sequential IS NOT NULL GROUP BY order_id, payment_sequential HAVING count(*) > 1 UNION ALL
  SELECT 'order_reviews', review_id, CAST(count(*) AS BIGINT) FROM s_reviews GROUP BY review_id HAVING count(*) > 1 UNION ALL
  SELECT 'products', product_id, CAST(count(*) AS BIGINT) FROM c_products GROUP BY product_id HAVING count(*) > 1 UNION ALL
  SELECT 'sellers', seller_id, CAST(count(*) AS BIGINT) FROM c_sellers GROUP BY seller_id HAVING count(*) > 1 UNION ALL
  SELECT 'category_translation', product_category_name, CAST(count(*) AS BIGINT) FROM b_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1)

SELECT * FROM (
  SELECT 'customers' AS table_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_key_rows FROM b_customers UNION ALL
  SELECT 'shop_orders', CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM b_orders UNION ALL
  SELECT 'order_items', CAST(count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL) AS BIGINT) FROM b_items UNION ALL
  SELECT 'order_payments', CAST(count(*) FILTER (WHERE order_id IS NULL OR payment_sequential IS NULL) AS BIGINT) FROM b_payments UNION ALL
  SELECT 'order_reviews', CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) FROM b_reviews UNION ALL
  SELECT 'products', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM b_products UNION ALL
  SELECT 'sellers', CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) FROM b_sellers UNION ALL
  SELECT 'category_translation', CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) FROM b_translation)

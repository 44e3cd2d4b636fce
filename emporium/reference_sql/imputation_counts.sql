SELECT * FROM (
  SELECT 'customers' AS table_name, CAST(0 AS BIGINT) AS null_imputed UNION ALL
  SELECT 'geolocation', CAST(0 AS BIGINT) UNION ALL
  SELECT 'shop_orders', CAST(0 AS BIGINT) UNION ALL
  SELECT 'order_items', CAST(count(*) FILTER (WHERE price IS NULL OR freight_value IS NULL) AS BIGINT) FROM b_items UNION ALL
  SELECT 'order_payments', CAST(count(*) FILTER (WHERE payment_value IS NULL OR payment_installments IS NULL) AS BIGINT) FROM b_payments UNION ALL
  SELECT 'order_reviews', CAST(0 AS BIGINT) UNION ALL
  SELECT 'products', CAST(count(*) FILTER (WHERE product_weight_g IS NULL OR product_length_cm IS NULL) AS BIGINT) FROM b_products UNION ALL
  SELECT 'sellers', CAST(0 AS BIGINT) UNION ALL
  SELECT 'category_translation', CAST(0 AS BIGINT))

SELECT * FROM (
  SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS INTEGER) AS column_count, 'customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state' AS column_names FROM customers UNION ALL
  SELECT 'geolocation' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS INTEGER) AS column_count, 'geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state' AS column_names FROM geolocation UNION ALL
  SELECT 'shop_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(8 AS INTEGER) AS column_count, 'order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date' AS column_names FROM shop_orders UNION ALL
  SELECT 'order_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS INTEGER) AS column_count, 'order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value' AS column_names FROM order_items UNION ALL
  SELECT 'order_payments' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS INTEGER) AS column_count, 'order_id, payment_sequential, payment_type, payment_installments, payment_value' AS column_names FROM order_payments UNION ALL
  SELECT 'order_reviews' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS INTEGER) AS column_count, 'review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp' AS column_names FROM order_reviews UNION ALL
  SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(9 AS INTEGER) AS column_count, 'product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm' AS column_names FROM products UNION ALL
  SELECT 'sellers' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(4 AS INTEGER) AS column_count, 'seller_id, seller_zip_code_prefix, seller_city, seller_state' AS column_names FROM sellers UNION ALL
  SELECT 'category_translation' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(2 AS INTEGER) AS column_count, 'product_category_name, product_category_name_english' AS column_names FROM category_translation)

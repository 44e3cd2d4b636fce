-- Bronze, cleaned and silver tables over the raw views, plus the shared facts.
-- Money is handled in whole cents so that sums and half-up rounding are exact.
WITH
b_customers AS (SELECT DISTINCT * FROM customers),
b_sellers AS (SELECT DISTINCT * FROM sellers),
b_geolocation AS (SELECT DISTINCT * FROM geolocation),
b_orders AS (SELECT DISTINCT * FROM shop_orders),
b_items AS (SELECT DISTINCT * FROM order_items),
b_payments AS (SELECT DISTINCT * FROM order_payments),
b_products AS (SELECT DISTINCT * FROM products),
b_translation AS (SELECT DISTINCT * FROM category_translation),
r_reviews AS (
  SELECT review_id, order_id,
         regexp_replace(review_score, '^\s+|\s+$', '', 'g') AS score_text,
         review_comment_title, review_comment_message,
         trim(review_creation_date, ' ') AS created_text,
         trim(review_answer_timestamp, ' ') AS answered_text
  FROM order_reviews
),
b_reviews AS (
  SELECT DISTINCT review_id, order_id,
    CASE WHEN regexp_full_match(score_text, '[+-]?[0-9]+') THEN TRY_CAST(score_text AS INTEGER) END AS review_score,
    review_comment_title, review_comment_message,
    timezone('UTC', CASE
      WHEN regexp_full_match(created_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(created_text, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(created_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(created_text, '%Y-%m-%d') END) AS review_creation_date,
    timezone('UTC', CASE
      WHEN regexp_full_match(answered_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(answered_text, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(answered_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(answered_text, '%Y-%m-%d') END) AS review_answer_timestamp
  FROM r_reviews
),
c_customers AS (
  SELECT trim(customer_id, ' ') AS customer_id, trim(customer_unique_id, ' ') AS customer_unique_id,
         customer_zip_code_prefix, lower(trim(customer_city, ' ')) AS customer_city,
         upper(trim(customer_state, ' ')) AS customer_state
  FROM b_customers WHERE trim(customer_id, ' ') <> ''
),
c_sellers AS (
  SELECT trim(seller_id, ' ') AS seller_id, seller_zip_code_prefix,
         lower(trim(seller_city, ' ')) AS seller_city, upper(trim(seller_state, ' ')) AS seller_state
  FROM b_sellers WHERE trim(seller_id, ' ') <> ''
),
c_geolocation AS (
  SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
         lower(trim(geolocation_city, ' ')) AS geolocation_city, upper(trim(geolocation_state, ' ')) AS geolocation_state
  FROM b_geolocation
  WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
),
o_secs AS (
  SELECT *,
    epoch_us(order_delivered_customer_date) // 1000000 - epoch_us(order_purchase_timestamp) // 1000000 AS delivery_secs,
    epoch_us(order_estimated_delivery_date) // 1000000 - epoch_us(order_purchase_timestamp) // 1000000 AS promised_secs
  FROM b_orders
),
c_orders AS (
  SELECT trim(order_id, ' ') AS order_id, trim(customer_id, ' ') AS customer_id,
         lower(trim(order_status, ' ')) AS order_status,
         order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date,
         CASE WHEN delivery_secs >= 0 THEN ((2 * delivery_secs + 864) // 1728) / 100.0 END AS delivery_duration_days,
         CASE WHEN promised_secs >= 0 THEN ((2 * promised_secs + 864) // 1728) / 100.0 END AS promised_days
  FROM o_secs WHERE trim(order_id, ' ') <> ''
),
c_items AS (
  SELECT trim(order_id, ' ') AS order_id, order_item_id, trim(product_id, ' ') AS product_id,
         trim(seller_id, ' ') AS seller_id, shipping_limit_date,
         coalesce(price, 0.0) AS price, coalesce(freight_value, 0.0) AS freight_value
  FROM b_items
  WHERE trim(order_id, ' ') <> '' AND trim(product_id, ' ') <> '' AND trim(seller_id, ' ') <> ''
),
c_payments AS (
  SELECT trim(order_id, ' ') AS order_id, payment_sequential, lower(trim(payment_type, ' ')) AS payment_type,
         coalesce(payment_installments, 1) AS payment_installments, coalesce(payment_value, 0.0) AS payment_value
  FROM b_payments WHERE trim(order_id, ' ') <> '' AND coalesce(payment_value, 0.0) >= 0
),
c_reviews AS (
  SELECT trim(review_id, ' ') AS review_id, trim(order_id, ' ') AS order_id, review_score,
         coalesce(regexp_replace(trim(review_comment_title, ' '), '[\r\n\t]+', ' ', 'g'), '') AS review_comment_title,
         coalesce(regexp_replace(trim(review_comment_message, ' '), '[\r\n\t]+', ' ', 'g'), '') AS review_comment_message,
         review_creation_date, review_answer_timestamp
  FROM b_reviews WHERE trim(review_id, ' ') <> '' AND review_score IS NOT NULL
),
p_trim AS (
  SELECT trim(product_id, ' ') AS product_id, lower(trim(product_category_name, ' ')) AS product_category_name,
         coalesce(product_name_lenght, 0) AS product_name_lenght,
         coalesce(product_description_lenght, 0) AS product_description_lenght,
         coalesce(product_photos_qty, 0) AS product_photos_qty, coalesce(product_weight_g, 0) AS product_weight_g,
         coalesce(product_length_cm, 0) AS product_length_cm, coalesce(product_height_cm, 0) AS product_height_cm,
         coalesce(product_width_cm, 0) AS product_width_cm
  FROM b_products WHERE trim(product_id, ' ') <> ''
),
c_products AS (
  SELECT p.*, CASE WHEN p.product_category_name IS NULL THEN 'unknown'
                   ELSE coalesce(t.product_category_name_english, p.product_category_name) END AS product_category_name_english
  FROM p_trim p LEFT JOIN b_translation t ON t.product_category_name = p.product_category_name
),
s_orders AS (SELECT * FROM c_orders WHERE customer_id IN (SELECT customer_id FROM c_customers)),
s_items AS (
  SELECT *, CAST(round(price * 100) AS BIGINT) AS price_cents,
         CAST(round(price * 100) AS BIGINT) + CAST(round(freight_value * 100) AS BIGINT) AS revenue_cents
  FROM c_items
  WHERE order_id IN (SELECT order_id FROM s_orders) AND product_id IN (SELECT product_id FROM c_products)
    AND seller_id IN (SELECT seller_id FROM c_sellers)
),
s_payments AS (
  SELECT *, CAST(round(payment_value * 100) AS BIGINT) AS value_cents
  FROM c_payments WHERE order_id IN (SELECT order_id FROM s_orders)
),
s_reviews AS (SELECT * FROM c_reviews WHERE order_id IN (SELECT order_id FROM s_orders)),
orders_customers AS (
  SELECT o.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
  FROM s_orders o JOIN c_customers c ON o.customer_id = c.customer_id
),
fact AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
         i.revenue_cents, i.revenue_cents / 100.0 AS revenue, oc.order_status, oc.order_purchase_timestamp,
         oc.customer_id, oc.customer_unique_id, oc.customer_city, oc.customer_state,
         p.product_category_name_english,
         CAST(timezone('UTC', oc.order_purchase_timestamp) AS DATE) AS sale_day
  FROM s_items i JOIN orders_customers oc ON i.order_id = oc.order_id JOIN c_products p ON i.product_id = p.product_id
),
order_values AS (SELECT order_id, sum(revenue_cents) AS value_cents FROM s_items GROUP BY order_id),
cust_orders AS (
  SELECT v.order_id, oc.customer_id, oc.customer_unique_id, oc.order_purchase_timestamp, v.value_cents
  FROM order_values v JOIN orders_customers oc ON v.order_id = oc.order_id
),
clv AS (
  SELECT customer_unique_id, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
         sum(value_cents) AS ltv_cents, sum(value_cents) / 100.0 AS lifetime_value,
         sign(sum(value_cents)) * ((2 * abs(sum(value_cents)) + count(*)) // (2 * count(*))) / 100.0 AS avg_order_spend,
         count(DISTINCT order_id) > 1 AS is_repeat_customer,
         CASE WHEN sum(value_cents) > 50000 THEN 'VIP' WHEN sum(value_cents) > 15000 THEN 'High Value' ELSE 'Standard' END AS customer_segment
  FROM cust_orders GROUP BY customer_unique_id
),
items_products AS (
  SELECT i.product_id, p.product_category_name_english, i.price_cents, i.revenue_cents
  FROM s_items i JOIN c_products p ON i.product_id = p.product_id
),
perf AS (
  SELECT product_id, product_category_name_english, CAST(count(*) AS BIGINT) AS units_sold,
         sum(revenue_cents) / 100.0 AS total_revenue,
         sign(sum(price_cents)) * ((2 * abs(sum(price_cents)) + count(*)) // (2 * count(*))) / 100.0 AS avg_unit_price
  FROM items_products GROUP BY ALL
),
daily AS (
  SELECT sale_day AS sale_date, sum(revenue_cents) / 100.0 AS total_revenue, CAST(count(*) AS BIGINT) AS total_orders
  FROM fact GROUP BY sale_day
),
monthly AS (
  SELECT CAST(date_trunc('month', sale_day) AS DATE) AS sale_month, sum(revenue_cents) / 100.0 AS total_revenue,
         CAST(count(*) AS BIGINT) AS total_orders
  FROM fact GROUP BY 1
),
dur_cents AS (
  SELECT *, CAST(round(delivery_duration_days * 100) AS BIGINT) AS dd_cents,
         CAST(round(promised_days * 100) AS BIGINT) AS pd_cents
  FROM orders_customers
),
by_state_delivery AS (
  SELECT customer_state,
         sign(sum(dd_cents)) * ((2 * abs(sum(dd_cents)) + count(dd_cents)) // (2 * count(dd_cents))) / 100.0 AS avg_delivery_duration_days,
         CAST(count(*) AS BIGINT) AS total_orders
  FROM dur_cents GROUP BY customer_state
),
items_orders AS (
  SELECT i.seller_id, CAST(round(o.delivery_duration_days * 100) AS BIGINT) AS dd_cents
  FROM s_items i JOIN s_orders o ON i.order_id = o.order_id
),
shipping AS (
  SELECT seller_id, CAST(count(*) AS BIGINT) AS items_shipped,
         sign(sum(dd_cents)) * ((2 * abs(sum(dd_cents)) + count(dd_cents)) // (2 * count(dd_cents))) / 100.0 AS avg_shipping_duration_days
  FROM items_orders GROUP BY seller_id
),
pay_dist AS (
  SELECT payment_type, CAST(count(*) AS BIGINT) AS transaction_count, sum(value_cents) / 100.0 AS total_payment_value,
         sign(sum(value_cents)) * ((2 * abs(sum(value_cents)) + count(*)) // (2 * count(*))) / 100.0 AS avg_transaction_value
  FROM s_payments GROUP BY payment_type
),
kpis AS (
  SELECT
    coalesce((SELECT sum(revenue_cents) FROM s_items), 0) / 100.0 AS total_revenue,
    (SELECT CAST(count(*) AS BIGINT) FROM s_orders) AS total_orders,
    (SELECT CAST(count(DISTINCT customer_unique_id) AS BIGINT) FROM c_customers) AS total_customers,
    (SELECT CAST(count(*) AS BIGINT) FROM c_products) AS total_products,
    (SELECT CAST(count(*) AS BIGINT) FROM c_sellers) AS total_sellers,
    coalesce((SELECT sign(sum(c)) * ((2 * abs(sum(c)) + count(c)) // (2 * count(c))) / 100.0
              FROM (SELECT CAST(round(delivery_duration_days * 100) AS BIGINT) AS c FROM s_orders)), 0.0) AS average_delivery_time_days,
    coalesce((SELECT sign(sum(c)) * ((2 * abs(sum(c)) + count(c)) // (2 * count(c))) / 100.0
              FROM (SELECT CAST(review_score AS BIGINT) * 100 AS c FROM s_reviews)), 0.0) AS average_review_score
)

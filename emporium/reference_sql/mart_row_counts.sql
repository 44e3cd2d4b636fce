SELECT * FROM (
  SELECT 'daily_sales' AS mart_name, 'sales' AS domain, CAST(count(*) AS BIGINT) AS row_count FROM daily UNION ALL
  SELECT 'weekly_sales', 'sales', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT CAST(date_trunc('week', sale_day) AS DATE) FROM fact) UNION ALL
  SELECT 'monthly_sales', 'sales', CAST(count(*) AS BIGINT) FROM monthly UNION ALL
  SELECT 'yearly_sales', 'sales', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT CAST(date_trunc('year', sale_day) AS DATE) FROM fact) UNION ALL
  SELECT 'revenue_by_state', 'sales', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT customer_state FROM fact) UNION ALL
  SELECT 'revenue_by_city', 'sales', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT customer_city, customer_state FROM fact) UNION ALL
  SELECT 'revenue_by_seller', 'sales', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT seller_id FROM fact) UNION ALL
  SELECT 'revenue_by_category', 'sales', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT product_category_name_english FROM fact) UNION ALL
  SELECT 'top_selling_products', 'sales', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT product_id, product_category_name_english FROM fact) UNION ALL
  SELECT 'average_order_value', 'sales', CAST(1 AS BIGINT) UNION ALL
  SELECT 'customer_lifetime_value', 'customers', CAST(count(*) AS BIGINT) FROM clv UNION ALL
  SELECT 'top_customer_cities', 'customers', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT customer_city, customer_state FROM c_customers) UNION ALL
  SELECT 'repeat_customer_stats', 'customers', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT is_repeat_customer FROM clv) UNION ALL
  SELECT 'product_performance', 'products', CAST(count(*) AS BIGINT) FROM perf UNION ALL
  SELECT 'category_performance', 'products', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT product_category_name_english FROM items_products) UNION ALL
  SELECT 'payment_method_distribution', 'finance', CAST(count(*) AS BIGINT) FROM pay_dist UNION ALL
  SELECT 'payment_installments_analysis', 'finance', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT payment_installments FROM s_payments) UNION ALL
  SELECT 'delivery_by_state', 'logistics', CAST(count(*) AS BIGINT) FROM by_state_delivery UNION ALL
  SELECT 'delivery_success_rates', 'logistics', CAST(1 AS BIGINT) UNION ALL
  SELECT 'seller_shipping_performance', 'logistics', CAST(count(*) AS BIGINT) FROM shipping UNION ALL
  SELECT 'executive_kpis', 'executive', CAST(1 AS BIGINT))

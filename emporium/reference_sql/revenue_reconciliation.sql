SELECT mart_name, mart_cents / 100.0 AS mart_revenue, ref.cents / 100.0 AS reference_revenue, mart_rows,
       abs(mart_cents - ref.cents) * 2 <= mart_rows + 1 AS agrees
FROM (
  SELECT 'daily_sales' AS mart_name, sum(c) AS mart_cents, CAST(count(*) AS BIGINT) AS mart_rows FROM (SELECT sum(revenue_cents) AS c FROM fact GROUP BY sale_day) UNION ALL
  SELECT 'weekly_sales', sum(c), CAST(count(*) AS BIGINT) FROM (SELECT sum(revenue_cents) AS c FROM fact GROUP BY date_trunc('week', sale_day)) UNION ALL
  SELECT 'monthly_sales', sum(c), CAST(count(*) AS BIGINT) FROM (SELECT sum(revenue_cents) AS c FROM fact GROUP BY date_trunc('month', sale_day)) UNION ALL
  SELECT 'yearly_sales', sum(c), CAST(count(*) AS BIGINT) FROM (SELECT sum(revenue_cents) AS c FROM fact GROUP BY date_trunc('year', sale_day)) UNION ALL
  SELECT 'revenue_by_state', sum(c), CAST(count(*) AS BIGINT) FROM (SELECT sum(revenue_cents) AS c FROM fact GROUP BY customer_state) UNION ALL
  SELECT 'revenue_by_city', sum(c), CAST(count(*) AS BIGINT) FROM (SELECT sum(revenue_cents) AS c FROM fact GROUP BY customer_city, customer_state) UNION ALL
  SELECT 'revenue_by_seller', sum(c), CAST(count(*) AS BIGINT) FROM (SELECT sum(revenue_cents) AS c FROM fact GROUP BY seller_id) UNION ALL
  SELECT 'revenue_by_category', sum(c), CAST(count(*) AS BIGINT) FROM (SELECT sum(revenue_cents) AS c FROM fact GROUP BY product_category_name_english) UNION ALL
  SELECT 'top_selling_products', sum(c), CAST(count(*) AS BIGINT) FROM (SELECT sum(revenue_cents) AS c FROM fact GROUP BY product_id, product_category_name_english) UNION ALL
  SELECT 'product_performance', sum(c), CAST(count(*) AS BIGINT) FROM (SELECT sum(revenue_cents) AS c FROM items_products GROUP BY product_id, product_category_name_english) UNION ALL
  SELECT 'category_performance', sum(c), CAST(count(*) AS BIGINT) FROM (SELECT sum(revenue_cents) AS c FROM items_products GROUP BY product_category_name_english) UNION ALL
  SELECT 'executive_kpis', CAST(round(total_revenue * 100) AS BIGINT), CAST(1 AS BIGINT) FROM kpis
) marts CROSS JOIN (SELECT coalesce(sum(revenue_cents), 0) AS cents FROM s_items) ref

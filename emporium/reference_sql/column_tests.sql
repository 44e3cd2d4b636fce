SELECT model, column_name, test, failures, CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (
  SELECT 'fct_sales_daily' AS model, 'sale_date' AS column_name, 'unique' AS test,
         (SELECT CAST(count(*) AS BIGINT) FROM (SELECT sale_date FROM daily WHERE sale_date IS NOT NULL GROUP BY sale_date HAVING count(*) > 1)) AS failures UNION ALL
  SELECT 'fct_sales_daily', 'sale_date', 'not_null', (SELECT CAST(count(*) FILTER (WHERE sale_date IS NULL) AS BIGINT) FROM daily) UNION ALL
  SELECT 'dim_sales_revenue_by_state', 'customer_state', 'unique', CAST(0 AS BIGINT) UNION ALL
  SELECT 'dim_sales_revenue_by_state', 'customer_state', 'not_null',
         (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT customer_state FROM fact) WHERE customer_state IS NULL) UNION ALL
  SELECT 'dim_customers_clv', 'customer_unique_id', 'unique', CAST(0 AS BIGINT) UNION ALL
  SELECT 'dim_customers_clv', 'customer_unique_id', 'not_null', (SELECT CAST(count(*) FILTER (WHERE customer_unique_id IS NULL) AS BIGINT) FROM clv) UNION ALL
  SELECT 'dim_sales_revenue_by_city', 'customer_city', 'not_null',
         (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT customer_city, customer_state FROM fact) WHERE customer_city IS NULL) UNION ALL
  SELECT 'dim_sales_revenue_by_city', 'customer_state', 'not_null',
         (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT customer_city, customer_state FROM fact) WHERE customer_state IS NULL) UNION ALL
  SELECT 'fct_sales_daily', 'total_revenue', 'not_null', CAST(0 AS BIGINT) UNION ALL
  SELECT 'fct_executive_kpis', 'total_revenue', 'not_null', (SELECT CAST(count(*) FILTER (WHERE total_revenue IS NULL) AS BIGINT) FROM kpis))

, dated AS (SELECT *, CAST(date_trunc('month', sale_day) AS DATE) AS sale_month FROM fact)
SELECT customer_state, product_category_name_english, sale_month,
       grouping(customer_state) = 1 AS state_is_total, grouping(product_category_name_english) = 1 AS category_is_total,
       grouping(sale_month) = 1 AS month_is_total,
       sum(revenue_cents) / 100.0 AS total_revenue, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders
FROM dated GROUP BY CUBE (customer_state, product_category_name_english, sale_month)

, days AS (SELECT customer_state, sale_day AS sale_date, count(*) AS total_items FROM fact WHERE sale_day IS NOT NULL GROUP BY ALL)
SELECT d.customer_state, d.sale_date, count(DISTINCT f.customer_unique_id) AS active_customers, CAST(any_value(d.total_items) AS BIGINT) AS total_items
FROM days d JOIN fact f ON f.customer_state IS NOT DISTINCT FROM d.customer_state AND f.sale_day BETWEEN d.sale_date - 27 AND d.sale_date
GROUP BY d.customer_state, d.sale_date

SELECT customer_state, CAST(count(DISTINCT customer_unique_id) AS DOUBLE) AS approx_customers, CAST(count(*) AS BIGINT) AS total_items FROM fact GROUP BY customer_state

SELECT customer_city, customer_state, CAST(count(*) AS BIGINT) AS customer_count FROM c_customers GROUP BY customer_city, customer_state ORDER BY customer_count DESC, customer_city ASC, customer_state ASC LIMIT 50

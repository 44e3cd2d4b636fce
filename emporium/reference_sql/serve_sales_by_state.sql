SELECT customer_state, sum(revenue_cents) / 100.0 AS total_revenue, CAST(count(*) AS BIGINT) AS total_orders FROM fact GROUP BY customer_state ORDER BY total_revenue DESC, customer_state ASC LIMIT 50

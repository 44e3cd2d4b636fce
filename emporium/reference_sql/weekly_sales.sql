SELECT CAST(date_trunc('week', sale_day) AS DATE) AS sale_week, sum(revenue_cents) / 100.0 AS total_revenue, CAST(count(*) AS BIGINT) AS total_orders FROM fact GROUP BY 1

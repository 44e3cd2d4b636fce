SELECT sale_day AS sale_date, CAST(count(*) AS BIGINT) AS total_items, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders, sum(revenue_cents) / 100.0 AS total_revenue FROM fact GROUP BY sale_day

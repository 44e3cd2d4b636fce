SELECT CAST(date_trunc('month', sale_day) AS DATE) AS sale_month, CAST(count(*) AS BIGINT) AS stored_rows,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders, min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase, sum(revenue_cents) / 100.0 AS total_revenue
FROM fact GROUP BY 1

SELECT product_category_name_english, sum(revenue_cents) / 100.0 AS total_revenue, CAST(count(*) AS BIGINT) AS total_orders FROM fact GROUP BY product_category_name_english

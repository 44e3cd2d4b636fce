SELECT product_id, product_category_name_english, sum(revenue_cents) / 100.0 AS total_revenue, CAST(count(*) AS BIGINT) AS total_units_sold FROM fact GROUP BY product_id, product_category_name_english

SELECT product_category_name_english, CAST(count(*) AS BIGINT) AS units_sold, sum(revenue_cents) / 100.0 AS total_revenue, sign(sum(price_cents)) * ((2 * abs(sum(price_cents)) + count(*)) // (2 * count(*))) / 100.0 AS avg_unit_price FROM items_products GROUP BY product_category_name_english

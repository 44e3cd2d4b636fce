SELECT * FROM perf WHERE product_category_name_english ILIKE '%HOME_%' ORDER BY total_revenue DESC, product_id ASC, product_category_name_english ASC NULLS LAST LIMIT 50

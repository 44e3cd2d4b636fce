SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id ASC, product_category_name_english ASC NULLS LAST) AS INTEGER) AS rank, * FROM perf ORDER BY total_revenue DESC, product_id ASC, product_category_name_english ASC NULLS LAST LIMIT 50

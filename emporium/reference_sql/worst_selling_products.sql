SELECT CAST(row_number() OVER (ORDER BY units_sold ASC, total_revenue ASC, product_id ASC, product_category_name_english ASC NULLS LAST) AS INTEGER) AS rank, * FROM perf ORDER BY units_sold ASC, total_revenue ASC, product_id ASC, product_category_name_english ASC NULLS LAST LIMIT 50

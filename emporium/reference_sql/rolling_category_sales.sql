, by_day AS (
  SELECT product_category_name_english, sale_day AS sale_date, sum(revenue_cents) AS cents
  FROM fact WHERE sale_day IS NOT NULL GROUP BY ALL
)
SELECT a.product_category_name_english, a.sale_date,
       sum(CASE WHEN b.sale_date > a.sale_date - 28 THEN b.cents ELSE 0 END) / 100.0 AS revenue_28_days,
       sum(CASE WHEN b.sale_date <= a.sale_date - 28 THEN b.cents ELSE 0 END) / 100.0 AS revenue_previous_28_days
FROM by_day a JOIN by_day b
  ON a.product_category_name_english IS NOT DISTINCT FROM b.product_category_name_english
 AND b.sale_date BETWEEN a.sale_date - 55 AND a.sale_date
GROUP BY ALL

, spelled AS (
  SELECT customer_state AS state, customer_city AS spelling FROM c_customers
  UNION ALL SELECT seller_state, seller_city FROM c_sellers
  UNION ALL SELECT geolocation_state, geolocation_city FROM c_geolocation
),
counted AS (
  SELECT state, spelling, count(*) AS row_count, trim(regexp_replace(strip_accents(spelling), '\s+', ' ', 'g')) AS plain
  FROM spelled WHERE spelling <> '' GROUP BY state, spelling
)
SELECT state, spelling, first_value(spelling) OVER (PARTITION BY state, plain ORDER BY row_count DESC, spelling) AS city_name, row_count
FROM counted

, centres AS (
  SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
  FROM c_geolocation GROUP BY 1
),
pairs AS (
  SELECT a.zip AS customer_zip_code_prefix, b.zip AS seller_zip_code_prefix,
         round(2 * 6371 * asin(sqrt(least(1, power(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * power(sin((b.lng - a.lng) / 2), 2)))), 3) AS distance_km
  FROM centres a, centres b
  WHERE a.zip IN (SELECT customer_zip_code_prefix FROM c_customers) AND b.zip IN (SELECT seller_zip_code_prefix FROM c_sellers)
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_zip_code_prefix ORDER BY distance_km, seller_zip_code_prefix) AS INTEGER) AS rank FROM pairs
)
SELECT customer_zip_code_prefix, rank, seller_zip_code_prefix, distance_km FROM ranked WHERE rank <= 3

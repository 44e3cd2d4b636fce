, place AS (
  SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
  FROM c_geolocation GROUP BY ALL
),
shipped AS (
  SELECT s.seller_state, oc.customer_state, CAST(round(i.freight_value * 100) AS BIGINT) AS freight_cents,
         CAST(round(oc.delivery_duration_days * 100) AS BIGINT) AS dd_cents,
         CASE WHEN a.zip = b.zip THEN 0.0
              ELSE 2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2)))) END AS km
  FROM s_items i JOIN orders_customers oc ON oc.order_id = i.order_id JOIN c_sellers s ON s.seller_id = i.seller_id
  LEFT JOIN place a ON a.zip = s.seller_zip_code_prefix LEFT JOIN place b ON b.zip = oc.customer_zip_code_prefix
)
SELECT seller_state, customer_state, CAST(count(*) AS BIGINT) AS items, avg(km) AS avg_distance_km,
       ((2 * sum(freight_cents) + count(*)) // (2 * count(*))) / 100.0 AS avg_freight_value,
       ((2 * sum(dd_cents) + count(dd_cents)) // (2 * count(dd_cents))) / 100.0 AS avg_delivery_duration_days
FROM shipped GROUP BY seller_state, customer_state

SELECT customer_segment, CAST(count(*) AS BIGINT) AS customer_count,
  ((2 * 10000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ())) / 100.0 AS percent
FROM (SELECT * FROM clv ORDER BY lifetime_value DESC, customer_unique_id ASC LIMIT 50) GROUP BY customer_segment

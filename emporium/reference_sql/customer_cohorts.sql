, bought AS (
  SELECT DISTINCT customer_unique_id AS person, CAST(date_trunc('month', timezone('UTC', order_purchase_timestamp)) AS DATE) AS month
  FROM cust_orders WHERE order_purchase_timestamp IS NOT NULL
),
started AS (SELECT person, min(month) AS cohort_month FROM bought GROUP BY person),
sizes AS (SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size FROM started GROUP BY cohort_month)
SELECT s.cohort_month, CAST(date_diff('month', s.cohort_month, b.month) AS INTEGER) AS months_since_first, z.cohort_size,
       CAST(count(*) AS BIGINT) AS active_customers,
       ((20000 * count(*) + z.cohort_size) // (2 * z.cohort_size)) / 100.0 AS retention_percent
FROM bought b JOIN started s ON s.person IS NOT DISTINCT FROM b.person JOIN sizes z ON z.cohort_month = s.cohort_month
GROUP BY s.cohort_month, b.month, z.cohort_size

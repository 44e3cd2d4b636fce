SELECT is_repeat_customer, customer_count, ((2 * 10000 * customer_count + sum(customer_count) OVER ()) // (2 * sum(customer_count) OVER ())) / 100.0 AS percent
FROM (SELECT is_repeat_customer, CAST(count(customer_unique_id) AS BIGINT) AS customer_count FROM clv GROUP BY is_repeat_customer)

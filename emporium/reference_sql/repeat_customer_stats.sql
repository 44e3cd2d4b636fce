SELECT is_repeat_customer, CAST(count(customer_unique_id) AS BIGINT) AS customer_count FROM clv GROUP BY is_repeat_customer

SELECT customer_segment, CAST(count(*) AS BIGINT) AS occurrences FROM clv WHERE customer_segment IS NOT NULL AND customer_segment NOT IN ('VIP', 'High Value', 'Standard') GROUP BY customer_segment

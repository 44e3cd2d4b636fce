SELECT payment_installments, CAST(count(*) AS BIGINT) AS transaction_count, sum(value_cents) / 100.0 AS total_payment_value FROM s_payments GROUP BY payment_installments

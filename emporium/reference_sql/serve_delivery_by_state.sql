SELECT * FROM by_state_delivery ORDER BY avg_delivery_duration_days ASC NULLS LAST, customer_state ASC LIMIT 50

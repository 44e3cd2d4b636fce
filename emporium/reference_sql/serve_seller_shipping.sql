SELECT * FROM shipping ORDER BY avg_shipping_duration_days ASC NULLS LAST, seller_id ASC LIMIT 50

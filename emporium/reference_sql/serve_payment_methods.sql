SELECT * FROM pay_dist ORDER BY total_payment_value DESC, payment_type ASC

SELECT customer_unique_id, total_orders, lifetime_value, avg_order_spend, is_repeat_customer, customer_segment FROM clv

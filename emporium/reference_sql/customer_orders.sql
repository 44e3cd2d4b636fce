SELECT order_id, customer_id, customer_unique_id, order_purchase_timestamp, value_cents / 100.0 AS order_value FROM cust_orders

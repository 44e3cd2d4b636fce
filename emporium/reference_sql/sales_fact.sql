SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, revenue, order_status, order_purchase_timestamp, customer_id, customer_unique_id, customer_city, customer_state, product_category_name_english FROM fact

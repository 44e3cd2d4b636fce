SELECT * EXCLUDE (promised_days) FROM c_orders

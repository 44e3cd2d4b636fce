SELECT sign(sum(c)) * ((2 * abs(sum(c)) + count(c)) // (2 * count(c))) / 100.0 AS average_order_value FROM (SELECT order_id, sum(revenue_cents) AS c FROM fact GROUP BY order_id)

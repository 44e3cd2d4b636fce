SELECT customer_state, sign(sum(dd_cents)) * ((2 * abs(sum(dd_cents)) + count(dd_cents)) // (2 * count(dd_cents))) / 100.0 AS avg_delivery_duration_days, sign(sum(pd_cents)) * ((2 * abs(sum(pd_cents)) + count(pd_cents)) // (2 * count(pd_cents))) / 100.0 AS avg_estimated_delivery_duration_days, CAST(count(*) AS BIGINT) AS total_orders FROM dur_cents GROUP BY customer_state

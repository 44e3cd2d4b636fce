SELECT CAST(date_diff('day', CAST(timezone('UTC', o.order_estimated_delivery_date) AS DATE),
                             CAST(timezone('UTC', o.order_delivered_customer_date) AS DATE)) AS INTEGER) AS days_late,
       CAST(count(*) AS BIGINT) AS reviews,
       sign(sum(r.review_score)) * ((200 * abs(sum(r.review_score)) + count(*)) // (2 * count(*))) / 100.0 AS avg_review_score
FROM s_reviews r JOIN s_orders o ON o.order_id = r.order_id
WHERE o.order_estimated_delivery_date IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1

SELECT check_name, passed,
       ((2 * 10000 * sum(CAST(passed AS INTEGER)) OVER () + 3) // 6) / 100.0 AS acceptance_rate
FROM (
  SELECT 'product_unique' AS check_name, (SELECT count(*) FROM perf) = (SELECT count(DISTINCT product_id) FROM perf) AS passed UNION ALL
  SELECT 'clv_value_present', (SELECT count(*) FILTER (WHERE lifetime_value IS NULL) FROM clv) = 0 UNION ALL
  SELECT 'payment_total_present', (SELECT count(*) FILTER (WHERE total_payment_value IS NULL) FROM pay_dist) = 0)

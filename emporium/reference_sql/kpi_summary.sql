SELECT * FROM (
  SELECT 1 AS position, 'Total Revenue' AS metric, CAST(total_revenue AS DOUBLE) AS value FROM kpis UNION ALL
  SELECT 2, 'Total Orders', CAST(total_orders AS DOUBLE) FROM kpis UNION ALL
  SELECT 3, 'Total Customers', CAST(total_customers AS DOUBLE) FROM kpis UNION ALL
  SELECT 4, 'Total Sellers', CAST(total_sellers AS DOUBLE) FROM kpis UNION ALL
  SELECT 5, 'Total Products', CAST(total_products AS DOUBLE) FROM kpis UNION ALL
  SELECT 6, 'Avg Delivery Time', CAST(average_delivery_time_days AS DOUBLE) FROM kpis UNION ALL
  SELECT 7, 'Avg Review Score', CAST(average_review_score AS DOUBLE) FROM kpis)

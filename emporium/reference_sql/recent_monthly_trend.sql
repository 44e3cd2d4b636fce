SELECT sale_month, strftime(sale_month, '%Y-%m') AS label, total_revenue, total_orders FROM (SELECT * FROM monthly ORDER BY sale_month DESC LIMIT 24) ORDER BY sale_month

SELECT sale_date, strftime(sale_date, '%m-%d') AS label, total_revenue, total_orders FROM (SELECT * FROM daily ORDER BY sale_date DESC LIMIT 60) ORDER BY sale_date

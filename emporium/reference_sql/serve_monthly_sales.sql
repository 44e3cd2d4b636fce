SELECT * FROM monthly ORDER BY sale_month DESC LIMIT 50

SELECT * FROM daily ORDER BY sale_date DESC LIMIT 50

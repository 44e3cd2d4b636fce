SELECT * FROM daily WHERE sale_date BETWEEN DATE '2022-01-01' AND DATE '2022-03-31' ORDER BY sale_date DESC

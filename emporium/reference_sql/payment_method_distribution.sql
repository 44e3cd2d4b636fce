SELECT * FROM pay_dist

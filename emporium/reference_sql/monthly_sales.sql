SELECT * FROM monthly

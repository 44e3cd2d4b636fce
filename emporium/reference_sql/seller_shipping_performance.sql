SELECT * FROM shipping

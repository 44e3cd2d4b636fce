SELECT * FROM c_products

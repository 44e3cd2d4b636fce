SELECT * FROM c_items

SELECT * FROM c_reviews

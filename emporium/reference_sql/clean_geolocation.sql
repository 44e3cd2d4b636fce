SELECT * FROM c_geolocation

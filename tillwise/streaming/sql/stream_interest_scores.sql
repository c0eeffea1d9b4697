SELECT * FROM interest

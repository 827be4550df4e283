SELECT * FROM trip_means

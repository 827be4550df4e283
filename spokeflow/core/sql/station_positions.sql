-- Each station's median position over the valid trips, taking lower middle values.
SELECT station_id,
       quantile_disc(latitude, 0.5) AS latitude, quantile_disc(longitude, 0.5) AS longitude
FROM trip_events
WHERE has_position
GROUP BY station_id

SELECT station_id,
       first(station_name ORDER BY event_position DESC) FILTER (station_name <> '') AS station_name,
       quantile_disc(latitude, 0.5) FILTER (has_position) AS latitude,
       quantile_disc(longitude, 0.5) FILTER (has_position) AS longitude,
       count(*) AS sightings, min(instant) AS first_seen, max(instant) AS last_seen
FROM trip_events
GROUP BY station_id

-- let ride_events = published_events
SELECT s.*, row_number() OVER (ORDER BY event_count DESC, station_id DESC) = 1 AS is_busiest,
       coalesce(departure_trips, 0) AS departure_trips, coalesce(arrival_trips, 0) AS arrival_trips,
       avg_departure_seconds, avg_arrival_seconds
FROM station_states s LEFT JOIN trip_means USING (station_id)

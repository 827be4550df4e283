-- let ride_events = logged_events
SELECT s.*, coalesce(departure_trips, 0) AS departure_trips,
       coalesce(arrival_trips, 0) AS arrival_trips, avg_departure_seconds, avg_arrival_seconds
FROM station_states s LEFT JOIN trip_means USING (station_id)

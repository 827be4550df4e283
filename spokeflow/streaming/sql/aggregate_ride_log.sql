-- let ride_events = logged_events
SELECT s.*, coalesce(COLUMNS('^depart_|^arrive_'), 0)
FROM station_states s LEFT JOIN trip_totals USING (station_id)

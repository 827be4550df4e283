SELECT station_id, event_count,
       row_number() OVER (ORDER BY event_count DESC, station_id DESC) AS busiest_rank
FROM station_states

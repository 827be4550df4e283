SELECT station_id, event_count
FROM station_states
ORDER BY event_count DESC, station_id DESC
LIMIT 1

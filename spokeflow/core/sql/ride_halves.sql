-- The starts and ends with a readable time.
SELECT seq, arrived_at, ride_id, event_type, station_id, instant
FROM valid_events
WHERE change <> 0 AND instant IS NOT NULL

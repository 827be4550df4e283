-- The rows that are trips, with their duration truncated toward zero.
SELECT * EXCLUDE (reason),
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_seconds
FROM checked_trips
WHERE reason IS NULL

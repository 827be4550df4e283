-- The events that arrived within two hours of their own time, either way.
SELECT *
FROM valid_events
WHERE instant BETWEEN arrived_at - INTERVAL 2 HOUR AND arrived_at + INTERVAL 2 HOUR

-- The events of the valid trips as a log that was published at one moment.
SELECT event_position AS seq, TIMESTAMP '2000-01-01' AS arrived_at,
       ride_id, event_type, station_id, event_time
FROM trip_events

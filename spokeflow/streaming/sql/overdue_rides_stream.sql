SELECT seq, ride_id, station_id, arrived_at + INTERVAL 2 HOUR AS due_at
FROM valid_events s
WHERE event_type = 'trip_start' AND due_at < (SELECT clock FROM log_clock)
  AND NOT EXISTS (
      SELECT 1 FROM valid_events e
      WHERE e.event_type = 'trip_end' AND e.ride_id = s.ride_id
        AND e.arrived_at BETWEEN s.arrived_at - INTERVAL 2 HOUR AND s.arrived_at + INTERVAL 2 HOUR)

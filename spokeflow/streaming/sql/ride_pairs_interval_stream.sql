WITH halves AS (
    SELECT ride_id, event_type, station_id, instant, min(seq) AS seq
    FROM punctual_events
    GROUP BY ALL
)
SELECT s.seq AS start_seq, e.seq AS end_seq, ride_id,
       s.station_id AS start_station_id, e.station_id AS end_station_id,
       (epoch_us(e.instant) - epoch_us(s.instant)) // 1000000 AS duration_seconds
FROM halves s JOIN halves e USING (ride_id)
WHERE s.event_type = 'trip_start' AND e.event_type = 'trip_end'
  AND e.instant BETWEEN s.instant AND s.instant + INTERVAL 24 HOUR

-- The trips that pairing completes.
WITH pairs AS (
    SELECT ride_id, own,
           if(own.event_type = 'trip_start', own, holder) AS s,
           if(own.event_type = 'trip_end', own, holder) AS e
    FROM pairing_steps
    WHERE waiting IS NULL
)
SELECT s.seq AS start_seq, e.seq AS end_seq, ride_id,
       s.station_id AS start_station_id, e.station_id AS end_station_id,
       (epoch_us(e.instant) - epoch_us(s.instant)) // 1000000 AS duration_seconds,
       s.instant AS started_at, e.instant AS ended_at,
       own.seq AS completed_seq, own.arrived_at AS completed_at
FROM pairs

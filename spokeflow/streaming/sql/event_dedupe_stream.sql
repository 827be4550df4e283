WITH RECURSIVE kept AS (
    SELECT min(seq) AS seq, arg_min(arrived_at, seq) AS arrived_at,
           ride_id, event_type, station_id, event_time
    FROM valid_events
    GROUP BY ALL
    UNION ALL
    SELECT min(later.seq), arg_min(later.arrived_at, later.seq),
           ride_id, event_type, station_id, event_time
    FROM kept JOIN valid_events later USING (ride_id, event_type, station_id, event_time)
    WHERE later.seq > kept.seq AND later.arrived_at >= kept.arrived_at + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT * FROM kept

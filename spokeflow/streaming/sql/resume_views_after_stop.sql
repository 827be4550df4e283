WITH counts AS (
    SELECT seq, station_id, 1 AS event_count, change AS balance,
           0 AS depart_count, 0 AS arrive_count
    FROM valid_events
    UNION ALL
    SELECT seq, station_id, 0, 0, (trip_role = 'depart')::INT, (trip_role = 'arrive')::INT
    FROM trip_roles
), phases AS (
    SELECT 'resumed' AS phase, * FROM counts
    UNION ALL
    SELECT 'stopped', * FROM counts
    WHERE coalesce(seq < (
        SELECT min(seq) FROM ride_events WHERE arrived_at >= TIMESTAMPTZ '2025-06-02 08:00:00+00'
    ), true)
)
SELECT phase, station_id, sum(COLUMNS('balance|_count'))::BIGINT
FROM phases
GROUP BY phase, station_id

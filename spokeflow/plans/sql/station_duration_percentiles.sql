WITH sorted AS (
    SELECT station_id, if(side = 'start', 'depart', 'arrive') AS trip_role, count(*) AS trips,
           list(duration_seconds ORDER BY duration_seconds) AS durations
    FROM trip_events
    GROUP BY ALL
)
SELECT station_id, trip_role, trips,
       durations[(50 * trips + 99) // 100] AS p50_seconds,
       durations[(90 * trips + 99) // 100] AS p90_seconds,
       durations[(99 * trips + 99) // 100] AS p99_seconds
FROM sorted

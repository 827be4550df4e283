WITH moves AS (
    SELECT instant, change FROM trip_events WHERE ended_at > started_at
), levels AS (
    SELECT *, (sum(-change) OVER (ORDER BY instant))::BIGINT AS in_progress
    FROM (SELECT * FROM moves UNION ALL SELECT DISTINCT date_trunc('hour', instant), 0 FROM moves)
)
SELECT date_trunc('hour', instant) AS hour_start, count(*) FILTER (change < 0) AS trips_started,
       max(in_progress) AS peak_in_progress,
       first(instant ORDER BY in_progress DESC, instant) AS peak_at
FROM levels
GROUP BY hour_start
HAVING trips_started > 0

WITH windows AS (
    SELECT station_id,
           time_bucket(INTERVAL 15 MINUTE, instant) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM punctual_events
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, station_id DESC))::INT
           AS busiest_rank,
       station_id, count(*) AS event_count
FROM windows
GROUP BY window_start, station_id
QUALIFY busiest_rank <= 3

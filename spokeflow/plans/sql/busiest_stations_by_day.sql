WITH days AS (
    SELECT instant::DATE AS event_date, station_id, count(*) AS event_count
    FROM valid_events
    WHERE instant IS NOT NULL
    GROUP BY ALL
)
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY event_count DESC, station_id DESC))::INT
           AS busiest_rank,
       station_id, event_count,
       event_count / sum(event_count) OVER (PARTITION BY event_date) AS day_share
FROM days
QUALIFY busiest_rank <= 10

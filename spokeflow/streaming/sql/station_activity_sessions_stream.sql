WITH gaps AS (
    SELECT *, instant > lag(instant) OVER (PARTITION BY station_id ORDER BY instant)
                            + INTERVAL 30 MINUTE AS begins
    FROM punctual_events
), sessions AS (
    SELECT *,
           count(if(begins, 1, NULL)) OVER (PARTITION BY station_id ORDER BY instant) AS session_no
    FROM gaps
)
SELECT station_id, min(instant) AS session_start, max(instant) AS session_end,
       count(*) AS event_count, sum(change)::BIGINT AS net_change
FROM sessions
GROUP BY station_id, session_no

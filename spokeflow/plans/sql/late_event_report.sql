WITH delays AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(instant) AS delay,
           lag(instant) OVER (PARTITION BY station_id ORDER BY seq) AS instant_before
    FROM valid_events
    WHERE instant IS NOT NULL
)
SELECT station_id, count(*) AS event_count,
       count(*) FILTER (instant < instant_before) AS out_of_order,
       count(*) FILTER (delay > 7200000000) AS late_events,
       count(*) FILTER (delay < 0) AS early_events,
       max(delay) // 1000000 AS max_delay_seconds,
       arg_max(instant, seq) = max(instant) AS last_is_newest
FROM delays
GROUP BY station_id

-- let ride_events = logged_events
WITH gaps AS (
    SELECT seq, log_partition, record_key, epoch_us(arrived_at) AS arrival,
           arrival - lag(epoch_us(arrived_at)) OVER (PARTITION BY log_partition ORDER BY seq) AS gap
    FROM event_log
)
SELECT log_partition, date_trunc('hour', make_timestamp(arrival)) AS hour_start,
       count(*) AS records, count(*) - count(station_id) AS rejected,
       count(station_id) FILTER (record_key IS DISTINCT FROM station_id) AS miskeyed,
       max(arrival - epoch_us(instant)) // 1000000 AS max_lag_seconds,
       max(gap) // 1000000 AS max_gap_seconds
FROM gaps LEFT JOIN valid_events USING (seq)
GROUP BY ALL

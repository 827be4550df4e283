WITH records AS (
    SELECT *, coalesce(seq > (SELECT max(reached_seq) FROM view_snapshot), true) AS pending,
           max(epoch_us(arrived_at)) OVER () - epoch_us(arrived_at) AS age
    FROM event_log
)
SELECT log_partition, count(*) FILTER (NOT pending) AS read_records,
       count(*) FILTER (pending) AS pending_records,
       coalesce(sum(strlen(payload)) FILTER (pending), 0)::BIGINT AS pending_bytes,
       min(seq) FILTER (pending) AS next_seq,
       coalesce(max(age) FILTER (pending), 0) // 1000000 AS lag_seconds
FROM records
GROUP BY log_partition

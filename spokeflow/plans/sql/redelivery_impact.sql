WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY ride_id, event_type, station_id, event_time) AS copy_no
    FROM valid_events
)
SELECT station_id, count(*) AS event_count, sum(change)::BIGINT AS balance,
       count(*) FILTER (copy_no = 1) AS distinct_count,
       (sum(change) FILTER (copy_no = 1))::BIGINT AS distinct_balance, max(copy_no) AS max_copies
FROM numbered
GROUP BY station_id

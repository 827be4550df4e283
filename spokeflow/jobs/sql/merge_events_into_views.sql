WITH parts AS (
    SELECT 0 AS stage, * FROM saved_views
    UNION ALL BY NAME SELECT 1 AS stage, * FROM station_states
    UNION ALL BY NAME SELECT 1 AS stage, * FROM trip_totals
)
SELECT station_id, arg_max(last_timestamp, stage) AS last_timestamp,
       arg_max(last_event_type, stage) AS last_event_type,
       coalesce(sum(COLUMNS('balance|_count|_sum')), 0)::BIGINT
FROM parts
GROUP BY station_id

SELECT seq, station_id, event_time AS last_timestamp, event_type AS last_event_type,
       (sum(change) OVER so_far)::BIGINT AS balance, count(*) OVER so_far AS event_count
FROM valid_events
WINDOW so_far AS (PARTITION BY station_id ORDER BY seq)

-- Each station's last event by arrival, its balance and its event count.
SELECT station_id,
       arg_max(event_time, seq) AS last_timestamp, arg_max(event_type, seq) AS last_event_type,
       sum(change)::BIGINT AS balance, count(*) AS event_count
FROM valid_events
GROUP BY station_id

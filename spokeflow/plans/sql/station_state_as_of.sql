WITH asked AS (
    SELECT DISTINCT * FROM station_requests WHERE endpoint IN ('last-activity', 'bike-balance')
)
SELECT request_id, r.station_id, count(seq) > 0 AS found, nullif(count(seq), 0) AS event_count,
       sum(change)::BIGINT AS balance,
       arg_max(event_time, seq) AS last_timestamp, arg_max(event_type, seq) AS last_event_type
FROM asked r
LEFT JOIN valid_events e
    ON e.station_id = r.station_id AND epoch_us(e.arrived_at) <= epoch_us(r.requested_at)
GROUP BY request_id, r.station_id

WITH asked AS (
    SELECT station_id, count(DISTINCT request_id) AS requests
    FROM station_requests
    WHERE station_id IS NOT NULL
    GROUP BY station_id
)
SELECT station_id, requests, event_count IS NOT NULL AS found,
       balance, last_timestamp, last_event_type
FROM asked LEFT JOIN station_states USING (station_id)

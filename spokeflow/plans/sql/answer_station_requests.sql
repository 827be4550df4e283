-- let trip_totals = saved_views
WITH answers AS (
    SELECT 'last-activity' AS endpoint, station_id, last_timestamp, last_event_type
    FROM saved_views WHERE last_timestamp <> ''
    UNION ALL BY NAME
    SELECT 'bike-balance' AS endpoint, station_id, balance
    FROM saved_views WHERE balance IS NOT NULL
    UNION ALL BY NAME
    (SELECT 'busiest' AS endpoint, station_id, event_count
     FROM saved_views WHERE event_count IS NOT NULL
     ORDER BY event_count DESC, station_id DESC LIMIT 1)
    UNION ALL BY NAME
    SELECT 'trip-stats' AS endpoint, * FROM trip_means
)
SELECT DISTINCT r.request_id, r.endpoint, a.station_id IS NOT NULL AS found, a.* EXCLUDE (endpoint)
FROM station_requests r
LEFT JOIN answers a
    ON a.endpoint = r.endpoint AND (a.station_id = r.station_id OR r.endpoint = 'busiest')
WHERE r.endpoint IN ('last-activity', 'bike-balance', 'trip-stats', 'busiest')

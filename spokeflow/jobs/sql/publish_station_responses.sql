-- let trip_totals = saved_views
WITH answers AS (
    SELECT station_id || '/last-activity' AS place, station_id,
           ['timestamp', 'event_type'] AS fields, [last_timestamp, last_event_type] AS texts,
           []::DOUBLE[] AS numbers
    FROM saved_views WHERE last_timestamp <> ''
    UNION ALL
    SELECT station_id || '/bike-balance', station_id, ['balance'], [], [balance]
    FROM saved_views WHERE balance IS NOT NULL
    UNION ALL
    (SELECT 'busiest', station_id, ['event_count'], [], [event_count]
     FROM saved_views WHERE event_count IS NOT NULL
     ORDER BY event_count DESC, station_id DESC LIMIT 1)
    UNION ALL
    SELECT station_id || '/trip-stats', station_id,
           ['departure_trips', 'arrival_trips', 'avg_departure_seconds', 'avg_arrival_seconds'], [],
           [departure_trips, arrival_trips, avg_departure_seconds, avg_arrival_seconds]
    FROM trip_means
)
SELECT '/stations/' || place AS path, unnest(['station_id'] || fields) AS field_name,
       unnest([station_id] || texts) AS text_value, unnest([NULL] || numbers) AS number_value
FROM answers

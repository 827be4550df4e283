WITH entries AS (
    SELECT 'station:' || station_id || ':state' AS store_key,
           unnest(['last_timestamp', 'last_event_type', 'balance', 'event_count']) AS field_name,
           unnest([last_timestamp, last_event_type, balance::VARCHAR, event_count::VARCHAR])
               AS field_value
    FROM saved_views
    UNION ALL
    SELECT 'station:' || station_id || ':trip_stats',
           unnest(['depart_sum', 'depart_count', 'arrive_sum', 'arrive_count']),
           coalesce(unnest([depart_sum, depart_count, arrive_sum, arrive_count]), 0)::VARCHAR
    FROM saved_views
    WHERE coalesce(depart_sum, depart_count, arrive_sum, arrive_count) IS NOT NULL
    UNION ALL
    SELECT 'stations:activity', station_id, event_count::VARCHAR FROM saved_views
)
SELECT * FROM entries WHERE field_value IS NOT NULL

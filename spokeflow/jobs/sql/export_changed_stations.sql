WITH compared AS (
    SELECT n.*,
           (n.last_timestamp, n.last_event_type, n.balance, n.event_count, n.activity_score)
               IS DISTINCT FROM
               (s.last_timestamp, s.last_event_type, s.balance, s.event_count, s.event_count)
               AS has_new_state,
           (n.depart_sum, n.depart_count, n.arrive_sum, n.arrive_count) IS DISTINCT FROM
               (s.depart_sum, s.depart_count, s.arrive_sum, s.arrive_count) AS has_new_trips
    FROM updated_views n LEFT JOIN saved_views s USING (station_id)
), entries AS (
    SELECT 'station:' || station_id || ':state' AS store_key,
           unnest(['last_timestamp', 'last_event_type', 'balance', 'event_count']) AS field_name,
           unnest([last_timestamp, last_event_type, balance::VARCHAR, event_count::VARCHAR])
               AS field_value
    FROM compared WHERE has_new_state
    UNION ALL
    SELECT 'station:' || station_id || ':trip_stats',
           unnest(['depart_sum', 'depart_count', 'arrive_sum', 'arrive_count']),
           coalesce(unnest([depart_sum, depart_count, arrive_sum, arrive_count]), 0)::VARCHAR
    FROM compared WHERE has_new_trips
    UNION ALL
    SELECT 'stations:activity', station_id, activity_score::VARCHAR
    FROM compared WHERE has_new_state
)
SELECT * FROM entries WHERE field_value IS NOT NULL

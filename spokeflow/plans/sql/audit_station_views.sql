-- let ride_events = snapshot_events
WITH sides AS (
    SELECT 'stored' AS side, * FROM view_snapshot
    UNION ALL BY NAME
    SELECT 'replayed' AS side, * FROM station_states LEFT JOIN trip_totals USING (station_id)
), fields AS (
    SELECT side, station_id,
           unnest(['depart_sum', 'depart_count', 'arrive_sum', 'arrive_count',
                   'balance', 'event_count', 'last_timestamp', 'last_event_type']) AS field_name,
           unnest([depart_sum, depart_count, arrive_sum, arrive_count, balance, event_count]::TEXT[]
                  || [last_timestamp, last_event_type]) AS content,
           unnest(['0', '0', '0', '0']) AS if_null
    FROM sides
)
SELECT station_id, field_name,
       coalesce(max(content) FILTER (side = 'stored'), max(if_null)) AS stored_value,
       coalesce(max(content) FILTER (side = 'replayed'), max(if_null)) AS replayed_value
FROM fields
GROUP BY ALL
HAVING stored_value IS DISTINCT FROM replayed_value

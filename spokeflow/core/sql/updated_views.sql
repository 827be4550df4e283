-- The saved views after the whole feed of updates.
WITH updates AS (
    SELECT seq, kind, station_id, unnest(view_fields), activity_score
    FROM view_updates
    WHERE station_id <> ''
), writes AS (
    SELECT *, event_count AS activity_score FROM saved_views
    UNION ALL BY NAME
    SELECT seq, station_id, last_timestamp, last_event_type, balance, event_count, activity_score
    FROM updates WHERE kind = 'station_state'
    UNION ALL BY NAME
    SELECT seq, station_id, depart_sum, depart_count, arrive_sum, arrive_count
    FROM updates WHERE kind = 'trip_stats'
)
SELECT station_id, any_value(COLUMNS(* EXCLUDE (station_id, seq)) ORDER BY seq DESC NULLS LAST)
FROM writes
GROUP BY station_id

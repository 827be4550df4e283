-- let ride_events = logged_events
WITH required AS (
    SELECT seq, unnest(['ride_id', 'event_type', 'station_id', 'timestamp']) AS field_name,
           unnest([1, 2, 3, 4]) AS place
    FROM event_log
), faults(seq, severity, reason, field_name) AS (
    SELECT seq, 0, 'not_json', NULL FROM log_documents WHERE document IS NULL
    UNION ALL
    SELECT seq, 0, 'not_object', NULL FROM log_documents WHERE json_type(document) <> 'OBJECT'
    UNION ALL
    SELECT seq, 10 + place, 'missing_field', field_name
    FROM required LEFT JOIN log_fields USING (seq, field_name)
    WHERE content IS NULL OR content::VARCHAR IN ('null', '""', 'false', '[]', '{}')
       OR (json_type = 'number' AND try_cast(content::VARCHAR AS DOUBLE) = 0)
    UNION ALL
    SELECT seq, 20 + place, 'wrong_type', field_name
    FROM required JOIN log_fields USING (seq, field_name)
    WHERE json_type <> 'string'
    UNION ALL
    SELECT seq, 30, 'bad_time', 'timestamp' FROM valid_events WHERE change <> 0 AND instant IS NULL
)
SELECT seq, reason, field_name, payload
FROM faults JOIN event_log USING (seq)
QUALIFY severity = min(severity) OVER (PARTITION BY seq)

WITH declared AS (
    SELECT seq, true AS is_declared,
           unnest(['ride_id', 'event_type', 'station_id', 'station_name', 'rideable_type',
                   'member_casual', 'timestamp']) AS field_name
    FROM log_documents
    WHERE json_type(document) = 'OBJECT'
), fields AS (
    SELECT seq, field_name, coalesce(json_type, 'absent') AS json_type,
           coalesce(is_declared AND json_type = 'string', false) AS conforms
    FROM log_fields FULL JOIN declared USING (seq, field_name)
)
SELECT arrived_at::DATE AS arrival_date, field_name, json_type,
       count(*) AS records, min(seq) AS first_seq, conforms
FROM fields JOIN log_documents USING (seq)
GROUP BY ALL

WITH chosen AS (
    SELECT seq, CASE field_name WHEN 'stationId' THEN 'station_id'
                     WHEN 'Timestamp' THEN 'timestamp' ELSE field_name END AS declared,
           declared <> field_name AS is_renamed,
           declared = 'timestamp' AND json_type = 'number'
               AND regexp_full_match(content::VARCHAR, '[1-9]\d{0,12}') AS is_converted,
           CASE WHEN json_type = 'string' THEN content ->> '$'
                WHEN is_converted THEN replace(
                    strftime(epoch_ms(content::BIGINT), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
                    '.000000', '') END AS repaired
    FROM log_fields
    QUALIFY row_number() OVER (PARTITION BY seq, declared ORDER BY is_renamed) = 1
)
SELECT seq, max(repaired) FILTER (declared = 'ride_id') AS ride_id,
       max(repaired) FILTER (declared = 'event_type') AS event_type,
       max(repaired) FILTER (declared = 'station_id') AS station_id,
       max(repaired) FILTER (declared = 'timestamp') AS event_time,
       bool_or(is_renamed) AS renamed, bool_or(is_converted) AS time_converted
FROM chosen
GROUP BY seq
HAVING (renamed OR time_converted)
    AND ride_id <> '' AND event_type <> '' AND station_id <> '' AND event_time <> ''

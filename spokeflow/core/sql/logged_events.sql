-- Each raw record with its declared fields, null where they are absent or not strings.
WITH strings AS (
    SELECT seq, map(list(field_name), list(content ->> '$')) AS fields
    FROM log_fields
    WHERE json_type = 'string'
    GROUP BY seq
)
SELECT seq, arrived_at, fields['ride_id'] AS ride_id, fields['event_type'] AS event_type,
       fields['station_id'] AS station_id, fields['station_name'] AS station_name,
       fields['rideable_type'] AS rideable_type, fields['member_casual'] AS member_casual,
       fields['timestamp'] AS event_time
FROM event_log JOIN strings USING (seq)

WITH events AS (
    SELECT *, unnest(['trip_start', 'trip_end']) AS event_type, unnest(station_ids) AS station_id,
           unnest(station_names) AS station_name, unnest(instants) AS instant
    FROM checked_lines
    WHERE is_record AND reason IS NULL
)
SELECT station_id AS record_key,
       row_number() OVER (
           PARTITION BY station_id ORDER BY instant, file_name, line_no, event_type DESC
       ) AS key_position,
       ride_id, event_type, station_id, station_name, rideable_type, member_casual,
       replace(strftime(instant, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time
FROM events

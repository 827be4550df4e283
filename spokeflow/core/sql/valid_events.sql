-- The events that count, with their time as an instant where it is readable.
SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
       CASE event_type WHEN 'trip_end' THEN 1 WHEN 'trip_start' THEN -1 ELSE 0 END AS change,
       CASE WHEN regexp_full_match(event_time,
                     '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                     || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                 AND event_time NOT LIKE '0000%'
            THEN make_timestamp(epoch_us(try_cast(event_time AS TIMESTAMPTZ))) END AS instant
FROM ride_events
WHERE ride_id <> '' AND event_type <> '' AND station_id <> '' AND event_time <> ''

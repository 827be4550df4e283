-- Trip rows with typed times and coordinates, and the reason why a row is no trip.
WITH typed AS (
    SELECT * EXCLUDE (started_at, ended_at, start_lat, start_lng, end_lat, end_lng),
           CASE WHEN regexp_full_match(COLUMNS('_at$'),
                         '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(\.\d{1,6})?')
                     AND COLUMNS('_at$') NOT LIKE '0000%'
                THEN try_cast(COLUMNS('_at$') AS TIMESTAMP) END,
           CASE WHEN regexp_full_match(COLUMNS('_lat|_lng'), '[+-]?\d+(\.\d+)?')
                THEN try_cast(COLUMNS('_lat|_lng') AS DOUBLE) END
    FROM trimmed_history
)
SELECT *,
       CASE WHEN '' IN (ride_id, start_station_id, end_station_id) THEN 'missing_id'
            WHEN started_at IS NULL OR ended_at IS NULL THEN 'bad_time' END AS reason
FROM typed

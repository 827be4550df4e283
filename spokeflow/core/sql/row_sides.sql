-- The start and the end of every trip row, valid or not.
WITH sides AS (
    SELECT *, 'start' AS side, start_station_id AS station_id, start_station_name AS station_name,
           started_at AS instant, start_lat AS latitude, start_lng AS longitude
    FROM checked_trips
    UNION ALL
    SELECT *, 'end', end_station_id, end_station_name, ended_at, end_lat, end_lng
    FROM checked_trips
)
SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AS has_position
FROM sides

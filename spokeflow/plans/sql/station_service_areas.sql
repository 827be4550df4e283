WITH RECURSIVE links AS (
    SELECT station_id, if(side = 'start', end_station_id, start_station_id) AS other
    FROM trip_events
    WHERE start_station_id <> end_station_id
    GROUP BY ALL
    HAVING count(*) >= 3
), reach AS (
    SELECT DISTINCT station_id, station_id AS other FROM trip_events
    UNION
    SELECT reach.station_id, links.other FROM reach JOIN links ON links.station_id = reach.other
)
SELECT station_id, min(other) AS area_id, count(*) AS area_size,
       (SELECT count(*) FROM links WHERE links.station_id = reach.station_id) AS links
FROM reach
GROUP BY station_id

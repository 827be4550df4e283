WITH routes AS (
    SELECT start_station_id, end_station_id,
           count(*) AS trips, avg(duration_seconds) AS avg_duration_seconds
    FROM valid_trips
    GROUP BY ALL
)
SELECT r.*, coalesce(back.trips, 0) AS reverse_trips,
       r.trips / sum(r.trips) OVER (PARTITION BY r.start_station_id) AS origin_share
FROM routes r
LEFT JOIN routes back
    ON back.start_station_id = r.end_station_id AND back.end_station_id = r.start_station_id

SELECT date_trunc('month', started_at)::DATE AS month_start, member_casual, rideable_type,
       count(*) AS trips, count(*) FILTER (start_station_id = end_station_id) AS round_trips,
       sum(duration_seconds)::BIGINT AS total_seconds,
       count(DISTINCT start_station_id) AS start_stations
FROM valid_trips
GROUP BY CUBE (month_start, member_casual, rideable_type)
HAVING trips > 0

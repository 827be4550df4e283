SELECT rideable_type, member_casual, hour(started_at)::INT AS hour_of_day, count(*) AS trips,
       sum(2 * 6371 * asin(least(1, sqrt(
           sin(radians(end_lat - start_lat) / 2) ^ 2
           + cos(radians(start_lat)) * cos(radians(end_lat))
               * sin(radians(end_lng - start_lng) / 2) ^ 2)))) AS total_km,
       total_km / (sum(duration_seconds) / 3600) AS speed_kmh
FROM valid_trips
WHERE start_station_id <> end_station_id AND duration_seconds > 0
  AND abs(start_lat) <= 90 AND abs(end_lat) <= 90 AND abs(start_lng) <= 180 AND abs(end_lng) <= 180
GROUP BY rideable_type, member_casual, hour_of_day

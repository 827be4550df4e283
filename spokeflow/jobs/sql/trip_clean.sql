SELECT row_id, ride_id, rideable_type, member_casual, start_station_id, start_station_name,
       end_station_id, end_station_name, started_at, ended_at, duration_seconds
FROM valid_trips

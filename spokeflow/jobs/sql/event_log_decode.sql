-- let ride_events = logged_events
SELECT seq, ride_id, event_type, station_id, station_name, rideable_type, member_casual,
       event_time, instant AS event_instant
FROM valid_events

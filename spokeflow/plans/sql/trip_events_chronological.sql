SELECT event_position, row_id, ride_id, event_type, station_id, station_name, event_time
FROM trip_events

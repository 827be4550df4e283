-- Each paired trip as a departure and as an arrival.
SELECT completed_seq AS seq, 'depart' AS trip_role, start_station_id AS station_id, duration_seconds
FROM paired_trips
UNION ALL
SELECT completed_seq, 'arrive', end_station_id, duration_seconds
FROM paired_trips

SELECT row_id, source_file, ride_id, reason
FROM checked_trips
WHERE reason IS NOT NULL

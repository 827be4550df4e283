SELECT start_half.seq AS start_seq, end_half.seq AS end_seq, ride_id,
       start_half.station_id AS start_station_id, end_half.station_id AS end_station_id,
       (epoch_us(end_half.instant) - epoch_us(start_half.instant)) // 1000000 AS duration_seconds
FROM first_halves
WHERE halves = 2 AND start_half IS NOT NULL AND end_half IS NOT NULL

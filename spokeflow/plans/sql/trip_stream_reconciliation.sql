WITH latest AS (
    SELECT * FROM valid_trips QUALIFY row_id = max(row_id) OVER (PARTITION BY ride_id)
)
SELECT ride_id,
       CASE WHEN row_id IS NULL THEN 'stream_only'
            WHEN halves IS NULL THEN 'history_only'
            WHEN start_half IS NULL THEN 'start_missing'
            WHEN end_half IS NULL THEN 'end_missing'
            WHEN start_half.station_id <> start_station_id OR end_half.station_id <> end_station_id
            THEN 'station_differs'
            WHEN start_half.instant <> started_at OR end_half.instant <> ended_at
            THEN 'time_differs'
            ELSE 'matched' END AS status,
       row_id, start_half.seq AS start_seq, end_half.seq AS end_seq
FROM latest FULL JOIN first_halves USING (ride_id)

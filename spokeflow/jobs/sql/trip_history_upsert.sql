SELECT ride_id, row_id, source_file, start_station_id, end_station_id, started_at, ended_at,
       count(*) OVER ride AS copies,
       count(DISTINCT (start_station_id, end_station_id, started_at, ended_at)) OVER ride > 1
           AS corrected
FROM valid_trips
WINDOW ride AS (PARTITION BY ride_id)
QUALIFY row_id = max(row_id) OVER ride

-- Each ride's first start and first end, and how many halves it has.
SELECT ride_id, count(*) AS halves,
       arg_min(half, seq) FILTER (event_type = 'trip_start') AS start_half,
       arg_min(half, seq) FILTER (event_type = 'trip_end') AS end_half
FROM ride_halves half
GROUP BY ride_id

-- The two events of every valid trip, numbered in time order.
SELECT *, 'trip_' || side AS event_type, if(side = 'end', 1, -1) AS change,
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_seconds,
       replace(strftime(instant, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time,
       row_number() OVER (ORDER BY instant, row_id, side DESC) AS event_position
FROM row_sides
WHERE reason IS NULL

WITH waits AS (
    SELECT abs(epoch_us(end_half.arrived_at) - epoch_us(start_half.arrived_at)) // 60000000
               AS waited,
           end_half.seq < start_half.seq AS end_first
    FROM first_halves
)
SELECT limit_minutes,
       (SELECT count(*) FROM waits WHERE waited < limit_minutes) AS paired_rides,
       (SELECT count(*) FROM waits WHERE waited >= limit_minutes) AS lost_rides,
       (SELECT count(*) FROM waits WHERE waited < limit_minutes AND end_first) AS end_first_rides
FROM unnest([1, 10, 60, 360, 1440, 4320]) limits(limit_minutes)

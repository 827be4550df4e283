WITH compared AS (
    SELECT row_id, ride_id, duration_seconds,
           CASE WHEN count(*) OVER route >= 10
                THEN quantile_disc(duration_seconds, 0.5) OVER route END AS route_median_seconds
    FROM valid_trips
    WINDOW route AS (PARTITION BY start_station_id, end_station_id)
)
SELECT *,
       CASE WHEN duration_seconds <= 0 THEN 'not_positive'
            WHEN duration_seconds > 86400 THEN 'over_a_day'
            WHEN route_median_seconds > 0 AND duration_seconds > 3 * route_median_seconds
            THEN 'slow_for_route' END AS reason
FROM compared
WHERE reason IS NOT NULL

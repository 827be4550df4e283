-- Seconds and numbers of paired trips per station and direction.
SELECT station_id,
       sum(if(trip_role = 'depart', duration_seconds, 0))::BIGINT AS depart_sum,
       count(*) FILTER (trip_role = 'depart') AS depart_count,
       sum(if(trip_role = 'arrive', duration_seconds, 0))::BIGINT AS arrive_sum,
       count(*) FILTER (trip_role = 'arrive') AS arrive_count
FROM trip_roles
GROUP BY station_id

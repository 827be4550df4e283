SELECT *,
       (sum(if(trip_role = 'depart', duration_seconds, 0)) OVER so_far)::BIGINT AS depart_sum,
       count(if(trip_role = 'depart', 1, NULL)) OVER so_far AS depart_count,
       (sum(if(trip_role = 'arrive', duration_seconds, 0)) OVER so_far)::BIGINT AS arrive_sum,
       count(if(trip_role = 'arrive', 1, NULL)) OVER so_far AS arrive_count
FROM trip_roles
WINDOW so_far AS (PARTITION BY station_id ORDER BY seq, trip_role DESC)

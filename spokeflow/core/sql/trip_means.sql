-- Trip totals as counts and means, rounded to hundredths in whole numbers with ties to even.
WITH roles AS (
    SELECT station_id, unnest(['depart', 'arrive']) AS trip_role,
           coalesce(unnest([depart_sum, arrive_sum]), 0)::HUGEINT AS total,
           coalesce(unnest([depart_count, arrive_count]), 0)::HUGEINT AS trips
    FROM trip_totals
    WHERE coalesce(depart_sum, depart_count, arrive_sum, arrive_count) IS NOT NULL
), means AS (
    SELECT *, abs(100 * total) // nullif(abs(trips), 0) AS cents,
           2 * (abs(100 * total) - cents * abs(trips)) + cents % 2 > abs(trips) AS goes_up,
           (sign(total) * sign(trips) * (cents + goes_up::INT))::DOUBLE / 100 AS mean
    FROM roles
)
SELECT station_id,
       (max(trips) FILTER (trip_role = 'depart'))::BIGINT AS departure_trips,
       (max(trips) FILTER (trip_role = 'arrive'))::BIGINT AS arrival_trips,
       max(mean) FILTER (trip_role = 'depart') AS avg_departure_seconds,
       max(mean) FILTER (trip_role = 'arrive') AS avg_arrival_seconds
FROM means
GROUP BY station_id

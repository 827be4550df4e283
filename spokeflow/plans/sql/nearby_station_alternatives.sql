WITH distances AS (
    SELECT a.station_id, b.station_id AS neighbor_id,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                   * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS distance_m
    FROM station_positions a
    JOIN station_positions b ON b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
)
SELECT station_id,
       (row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbor_id DESC))::INT
           AS neighbor_rank,
       neighbor_id, distance_m
FROM distances
WHERE distance_m <= 500 AND station_id <> neighbor_id
QUALIFY neighbor_rank <= 3

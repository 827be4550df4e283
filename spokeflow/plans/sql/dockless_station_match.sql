WITH stations AS (
    SELECT station_id,
           quantile_disc(latitude, 0.5) AS latitude, quantile_disc(longitude, 0.5) AS longitude
    FROM row_sides
    WHERE has_position AND station_id <> ''
    GROUP BY station_id
), distances AS (
    SELECT row_id, side, b.station_id,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                   * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS metres
    FROM row_sides a
    LEFT JOIN stations b ON b.latitude BETWEEN a.latitude - 0.003 AND a.latitude + 0.003
    WHERE has_position AND a.station_id = ''
)
SELECT row_id, side, if(metres <= 250, distances.station_id, NULL) AS station_id,
       if(metres <= 250, metres, NULL) AS distance_m
FROM distances
QUALIFY row_number() OVER (PARTITION BY row_id, side ORDER BY metres, distances.station_id DESC) = 1

SELECT station_id, isodow(instant)::INT AS iso_weekday, hour(instant)::INT AS hour_of_day,
       count(*) FILTER (side = 'start') AS departures, count(*) FILTER (side = 'end') AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS station_share
FROM trip_events
GROUP BY station_id, iso_weekday, hour_of_day

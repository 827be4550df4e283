WITH stations AS (
    SELECT station_id, count(*) AS sightings,
           first(station_name ORDER BY event_position DESC) FILTER (station_name <> '') AS name,
           if(regexp_full_match(station_id, '\d+\.\d*'),
              rtrim(rtrim(station_id, '0'), '.'), upper(station_id)) AS stem
    FROM trip_events
    GROUP BY station_id
)
SELECT station_id, sightings,
       first_value(station_id) OVER by_use AS usual_id,
       first_value(sightings) OVER by_use AS usual_sightings,
       coalesce(name = first_value(name) OVER by_use, false) AS same_name
FROM stations
WINDOW by_use AS (PARTITION BY stem ORDER BY sightings DESC, station_id DESC)
QUALIFY station_id <> usual_id

WITH marked AS (
    SELECT *, lag(station_name) OVER (PARTITION BY station_id ORDER BY seq) AS name_before
    FROM valid_events
    WHERE station_name <> ''
), numbered AS (
    SELECT *, 1 + count(nullif(name_before, station_name))
                  OVER (PARTITION BY station_id ORDER BY seq) AS name_version
    FROM marked
)
SELECT station_id, name_version, station_name, min(seq) AS from_seq,
       arg_min(arrived_at, seq) AS valid_from,
       lead(arg_min(arrived_at, seq)) OVER (PARTITION BY station_id ORDER BY name_version)
           AS valid_to,
       count(*) AS event_count
FROM numbered
GROUP BY station_id, name_version, station_name

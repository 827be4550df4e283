WITH cells AS (
    SELECT column_name, cell,
           regexp_replace(cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS trimmed
    FROM trip_history
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_file))))
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, trimmed) AS frequency FROM cells
)
SELECT column_name, count(frequency) - count(cell) AS null_cells,
       count(*) FILTER (trimmed = '') AS blank_cells,
       count(*) FILTER (trimmed <> '' AND trimmed <> cell) AS padded_cells,
       count(DISTINCT nullif(trimmed, '')) AS distinct_values,
       coalesce(max(length(cell)), 0) AS max_length,
       first(trimmed ORDER BY frequency DESC, trimmed DESC) FILTER (trimmed <> '') AS top_value,
       coalesce(max(frequency) FILTER (trimmed <> ''), 0) AS top_count
FROM unnest(['ride_id', 'rideable_type', 'started_at', 'ended_at', 'start_station_name',
             'start_station_id', 'end_station_name', 'end_station_id', 'start_lat', 'start_lng',
             'end_lat', 'end_lng', 'member_casual']) trip_columns(column_name)
LEFT JOIN counted USING (column_name)
GROUP BY column_name

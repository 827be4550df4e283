-- Every line of the trip files with its trip columns, and the reason why it yields no events.
WITH split AS (
    SELECT *,
           regexp_extract(line_text || ',', '^(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|),)*')
               AS whole,
           [if(cell LIKE '"%',
               replace(regexp_extract(cell, '^"(([^"]|"")*)"', 1), '""', '"')
                   || regexp_replace(cell, '^"([^"]|"")*"', ''),
               cell)
            FOR cell IN regexp_extract_all(whole, '("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|),', 1)
           ] AS cells
    FROM trip_csv_lines
), headers AS (
    SELECT file_name,
           [len(cells) + 1 - list_position(list_reverse(cells), name)
            FOR name IN ['ride_id', 'start_station_id', 'end_station_id', 'started_at', 'ended_at',
                         'start_station_name', 'end_station_name', 'rideable_type', 'member_casual']
           ] AS layout
    FROM split
    WHERE line_no = 1
), typed AS (
    SELECT *, coalesce(list_count(layout) = 9, false) AS header_ok,
           [regexp_replace(cells[place], '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
            FOR place IN layout] AS picked,
           [CASE WHEN regexp_full_match(clock,
                          '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(\.\d{1,6})?')
                      AND clock NOT LIKE '0000%'
                 THEN try_cast(clock AS TIMESTAMP) END
            FOR clock IN picked[4:5]] AS instants
    FROM split LEFT JOIN headers USING (file_name)
)
SELECT file_name, line_no, line_text, header_ok, line_no > 1 AND line_text <> '' AS is_record,
       picked[1] AS ride_id, picked[2:3] AS station_ids, instants, picked[6:7] AS station_names,
       picked[8] AS rideable_type, picked[9] AS member_casual,
       CASE WHEN NOT header_ok THEN 'bad_header'
            WHEN whole <> line_text || ',' OR list_count(picked) < 9 THEN 'malformed'
            WHEN list_contains(picked[1:3], '') THEN 'missing_id'
            WHEN list_count(instants) < 2 THEN 'bad_time' END AS reason
FROM typed

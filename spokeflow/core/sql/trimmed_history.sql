-- Raw trip rows with every cell trimmed of Unicode white space, and null as ''.
SELECT row_id, source_file,
       regexp_replace(coalesce(COLUMNS(* EXCLUDE (row_id, source_file)), ''),
                      '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
FROM trip_history

-- Each raw record with its payload as JSON, if it is that. DuckDB's own test would also pass
-- trailing commas, NaN and Infinity.
SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
       CASE WHEN json_valid(payload) AND NOT regexp_matches(
                     regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
            THEN payload::JSON END AS document
FROM event_log

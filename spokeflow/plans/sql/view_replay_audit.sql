WITH counts AS (
    SELECT station_id, seq, view_fields.event_count AS sent,
           lag(view_fields.event_count) OVER earlier AS sent_before,
           max(view_fields.event_count) OVER earlier AS highest_before
    FROM view_updates
    WHERE kind = 'station_state' AND station_id <> '' AND view_fields.event_count IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY station_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT station_id, count(*) AS updates, count(*) FILTER (sent < sent_before) AS rewinds,
       count(*) FILTER (sent <= highest_before) AS restated,
       max(sent) AS highest_count, arg_max(sent, seq) AS final_count,
       max(sent) = arg_max(sent, seq) AS caught_up
FROM counts
GROUP BY station_id

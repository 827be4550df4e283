WITH weeks AS (
    SELECT station_id, date_trunc('week', instant)::DATE AS week_start, count(*) AS events
    FROM trip_events
    GROUP BY ALL
), weeks_after AS (
    SELECT station_id, week_start + 7 AS week_start, events AS events_before FROM weeks
)
SELECT station_id, week_start, coalesce(events, 0) AS event_count,
       coalesce(events_before, 0) AS previous_count, event_count / events_before - 1 AS growth
FROM weeks FULL JOIN weeks_after USING (station_id, week_start)
WHERE week_start <= (SELECT max(week_start) FROM weeks)

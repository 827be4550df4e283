WITH months AS (
    SELECT date_trunc('month', instant)::DATE AS month_start, station_id,
           count(*) AS event_count, sum(change)::BIGINT AS balance, max(instant) AS last_event_at,
           first(event_type ORDER BY instant DESC, seq DESC) AS last_event_type
    FROM valid_events
    WHERE instant IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY event_count DESC, station_id DESC)
              AS busiest_rank
FROM months

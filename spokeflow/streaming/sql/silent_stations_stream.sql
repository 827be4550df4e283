WITH gaps AS (
    SELECT station_id, arrived_at AS silent_since,
           lead(arrived_at) OVER (PARTITION BY station_id ORDER BY arrived_at) AS resumed_at
    FROM valid_events
)
SELECT *, (epoch_us(coalesce(resumed_at, (SELECT clock FROM log_clock))) - epoch_us(silent_since))
              // 1000000 AS silent_seconds
FROM gaps
WHERE coalesce(resumed_at, (SELECT clock FROM log_clock)) >= silent_since + INTERVAL 12 HOUR

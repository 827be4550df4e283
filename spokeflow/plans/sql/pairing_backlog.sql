WITH waits AS (
    SELECT own.arrived_at AS began_at, completed_at
    FROM pairing_steps LEFT JOIN paired_trips ON own.seq = least(start_seq, end_seq)
    WHERE waiting.seq = own.seq
), changes(changed_at, kind) AS (
    SELECT began_at, 'began' FROM waits
    UNION ALL
    SELECT greatest(began_at, completed_at), 'paired' FROM waits WHERE completed_at IS NOT NULL
    UNION ALL
    SELECT began_at + INTERVAL 24 HOUR, 'expired' FROM waits WHERE completed_at IS NULL
), hours AS (
    SELECT date_trunc('hour', changed_at) AS hour_start, count(*) FILTER (kind = 'began') AS began,
           count(*) FILTER (kind = 'paired') AS paired,
           count(*) FILTER (kind = 'expired') AS expired
    FROM changes
    WHERE changed_at <= (SELECT clock FROM log_clock)
    GROUP BY hour_start
)
SELECT *, (sum(began - paired - expired) OVER (ORDER BY hour_start))::BIGINT AS waiting
FROM hours

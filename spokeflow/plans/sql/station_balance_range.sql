WITH balances AS (
    SELECT station_id, instant, change,
           (sum(change) OVER (PARTITION BY station_id, instant::DATE ORDER BY instant))::BIGINT
               AS balance
    FROM trip_events
)
SELECT station_id, instant::DATE AS event_date, -least(min(balance), 0) AS bikes_needed,
       greatest(max(balance), 0) - least(min(balance), 0) AS docks_needed,
       sum(change)::BIGINT AS net_change,
       first(instant ORDER BY balance, instant) FILTER (balance < 0) AS lowest_at
FROM balances
GROUP BY ALL

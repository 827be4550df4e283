SELECT station_id, instant::DATE AS event_date,
       count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
       count(*) FILTER (change = 0) AS other_events, sum(change)::BIGINT AS net_change,
       (sum(sum(change)) OVER (PARTITION BY station_id ORDER BY event_date))::BIGINT
           AS closing_balance
FROM valid_events
WHERE instant IS NOT NULL
GROUP BY station_id, event_date

SELECT station_id, time_bucket(INTERVAL 15 MINUTE, instant) AS window_start,
       count(*) AS event_count, count(*) FILTER (change < 0) AS departures,
       count(*) FILTER (change > 0) AS arrivals, sum(change)::BIGINT AS net_change
FROM punctual_events
GROUP BY ALL

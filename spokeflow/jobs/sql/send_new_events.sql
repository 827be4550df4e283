-- let ride_events = logged_events
SELECT seq, if(e.arrived_at < TIMESTAMP '2025-06-02', 1, 2) AS send_no, station_id AS message_key,
       payload AS message_value,
       row_number() OVER (PARTITION BY station_id ORDER BY send_no, seq) AS key_position
FROM valid_events e JOIN event_log USING (seq)

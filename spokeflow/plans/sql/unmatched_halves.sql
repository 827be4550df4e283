SELECT own.seq AS seq, ride_id, own.event_type AS event_type, own.station_id AS station_id,
       if((SELECT clock FROM log_clock) >= own.arrived_at + INTERVAL 24 HOUR, 'expired', 'waiting')
           AS status
FROM pairing_steps
WHERE waiting.seq = own.seq
  AND own.seq NOT IN (SELECT least(start_seq, end_seq) FROM paired_trips)

SELECT own.seq AS seq, ride_id, own.event_type AS event_type, holder.seq AS kept_seq,
       own.station_id = holder.station_id AND own.instant = holder.instant AS same_content
FROM pairing_steps
WHERE waiting.seq = holder.seq

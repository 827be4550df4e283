-- The greatest arrival time of any row.
SELECT make_timestamp(max(epoch_us(arrived_at))) AS clock
FROM ride_events

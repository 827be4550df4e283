SELECT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date, log_partition,
       count(*) AS records, count(*) - count(payload) AS null_payloads,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM event_log
GROUP BY ALL

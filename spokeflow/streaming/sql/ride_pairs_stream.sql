SELECT * EXCLUDE (started_at, ended_at, completed_seq), end_seq < start_seq AS end_first
FROM paired_trips

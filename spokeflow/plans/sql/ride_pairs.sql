SELECT * EXCLUDE (completed_seq, completed_at) FROM paired_trips

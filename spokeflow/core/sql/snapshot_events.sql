-- The records of the raw log that the copy of the views had read.
SELECT * FROM logged_events WHERE seq <= (SELECT max(reached_seq) FROM view_snapshot)

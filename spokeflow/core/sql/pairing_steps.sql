-- Each half with the half that waits before it arrives, and the one that waits after it.
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT ride_id, row_number() OVER (PARTITION BY ride_id ORDER BY seq) AS turn, own
    FROM ride_halves own
), steps AS (
    SELECT ride_id, turn, own, if(false, own, NULL) AS holder, own AS waiting
    FROM queue
    WHERE turn = 1
    UNION ALL
    SELECT q.ride_id, q.turn, q.own, s.waiting,
           CASE WHEN s.waiting IS NULL THEN q.own
                WHEN q.own.arrived_at >= s.waiting.arrived_at + INTERVAL 24 HOUR THEN q.own
                WHEN q.own.event_type = s.waiting.event_type THEN s.waiting END
    FROM steps s JOIN queue q ON q.ride_id = s.ride_id AND q.turn = s.turn + 1
)
SELECT * FROM steps

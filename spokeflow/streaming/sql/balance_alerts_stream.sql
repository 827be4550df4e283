WITH RECURSIVE balances AS MATERIALIZED (
    SELECT seq, station_id, arrived_at,
           (sum(change) OVER (PARTITION BY station_id ORDER BY seq))::BIGINT AS balance
    FROM valid_events
), alerts AS (
    SELECT min(seq) AS seq, station_id, 0::BIGINT AS mark, arg_min(balance, seq) AS balance
    FROM balances
    WHERE abs(balances.balance) = 10
    GROUP BY station_id
    UNION ALL
    SELECT min(later.seq), station_id, alerts.balance, arg_min(later.balance, later.seq)
    FROM alerts JOIN balances later USING (station_id)
    WHERE later.seq > alerts.seq AND abs(later.balance - alerts.balance) = 10
    GROUP BY station_id, alerts.balance
)
SELECT seq, station_id, arrived_at, if(balance < mark, 'draining', 'filling') AS alert, balance
FROM alerts JOIN balances USING (seq, station_id, balance)

-- Snapshot quantity change against net settled trades since the previous snapshot.
WITH snaps AS (
    SELECT portfolio_id, instrument_id, position_date, sum(quantity) AS quantity
    FROM stg_positions
    WHERE portfolio_id IS NOT NULL AND instrument_id IS NOT NULL AND position_date IS NOT NULL
    GROUP BY portfolio_id, instrument_id, position_date
), prev AS (
    SELECT *, lag(position_date) OVER w AS prev_date, quantity - lag(quantity) OVER w AS quantity_change
    FROM snaps WINDOW w AS (PARTITION BY portfolio_id, instrument_id ORDER BY position_date)
)
SELECT p.portfolio_id, p.instrument_id, p.position_date, p.prev_date, p.quantity_change,
       coalesce((SELECT sum(CASE WHEN t.trade_type = 'buy' THEN t.quantity ELSE -t.quantity END)
                 FROM stg_trades t
                 WHERE t.portfolio_id = p.portfolio_id AND t.instrument_id = p.instrument_id
                   AND t.trade_type IN ('buy', 'sell', 'sell_short')
                   AND t.trade_date > p.prev_date AND t.trade_date <= p.position_date), 0) AS traded_quantity,
       p.quantity_change - coalesce((SELECT sum(CASE WHEN t.trade_type = 'buy' THEN t.quantity ELSE -t.quantity END)
                 FROM stg_trades t
                 WHERE t.portfolio_id = p.portfolio_id AND t.instrument_id = p.instrument_id
                   AND t.trade_type IN ('buy', 'sell', 'sell_short')
                   AND t.trade_date > p.prev_date AND t.trade_date <= p.position_date), 0) AS break_quantity
FROM prev p WHERE p.prev_date IS NOT NULL

-- Settled totals per portfolio over each trade's latest delivery.
WITH latest AS (
    SELECT DISTINCT t.* FROM raw_trades t
    WHERE t.loaded_at = (SELECT max(x.loaded_at) FROM raw_trades x WHERE x.trade_id = t.trade_id)
)
SELECT portfolio_id, count(*) AS num_trades, sum(abs(notional_amount)) AS gross_notional,
       sum(notional_amount) AS net_notional
FROM latest WHERE status = 'settled' GROUP BY portfolio_id

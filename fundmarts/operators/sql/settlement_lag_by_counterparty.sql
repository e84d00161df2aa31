-- Settlement timing per counterparty with a two-day standard.
SELECT counterparty_id, count(*) AS num_trades, avg(CAST(settlement_days AS DOUBLE)) AS avg_settlement_days,
       max(settlement_days) AS max_settlement_days,
       count(*) FILTER (WHERE settlement_days > 2) AS late_trades,
       count(*) FILTER (WHERE settlement_days < 0) AS negative_trades,
       count(*) FILTER (WHERE settlement_days IS NULL) AS undated_trades
FROM stg_trades GROUP BY counterparty_id

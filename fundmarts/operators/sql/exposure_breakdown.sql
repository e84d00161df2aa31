-- Market value per portfolio and date by currency, liquidity class and instrument type, with shares.
WITH long AS (
    SELECT portfolio_id, position_date, 'currency' AS dimension, currency AS dimension_value, market_value FROM int_daily_positions
    UNION ALL
    SELECT portfolio_id, position_date, 'liquidity_class', liquidity_class, market_value FROM int_daily_positions
    UNION ALL
    SELECT portfolio_id, position_date, 'instrument_type', instrument_type, market_value FROM int_daily_positions
), grouped AS (
    SELECT portfolio_id, position_date, dimension, dimension_value, sum(market_value) AS market_value,
           count(*) AS num_positions
    FROM long GROUP BY portfolio_id, position_date, dimension, dimension_value
), totals AS (
    SELECT portfolio_id, position_date, sum(market_value) AS total FROM int_daily_positions GROUP BY 1, 2
)
SELECT g.*, CASE WHEN t.total <> 0 THEN CAST(g.market_value AS DOUBLE) / CAST(t.total AS DOUBLE) ELSE 0.0 END AS share
FROM grouped g JOIN totals t ON t.portfolio_id = g.portfolio_id AND t.position_date = g.position_date

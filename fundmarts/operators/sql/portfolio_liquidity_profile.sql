-- Market value and share of each liquidity class on every snapshot date, with the change since the previous one.
WITH days AS (
    SELECT portfolio_id, position_date, sum(market_value) AS total FROM int_daily_positions GROUP BY ALL
), held AS (
    SELECT d.portfolio_id, d.position_date, c.liquidity_class, d.total,
           coalesce((SELECT sum(p.market_value) FROM int_daily_positions p
                     WHERE p.portfolio_id = d.portfolio_id AND p.position_date = d.position_date
                       AND p.liquidity_class = c.liquidity_class), 0) AS market_value
    FROM days d CROSS JOIN (VALUES ('liquid'), ('semi_liquid'), ('illiquid'), ('other')) c(liquidity_class)
), shares AS (
    SELECT *, CASE WHEN total <> 0 THEN market_value::DOUBLE / total::DOUBLE ELSE 0 END AS share FROM held
)
SELECT portfolio_id, position_date, liquidity_class, market_value, share,
       share - lag(share) OVER (PARTITION BY portfolio_id, liquidity_class ORDER BY position_date) AS share_change
FROM shares

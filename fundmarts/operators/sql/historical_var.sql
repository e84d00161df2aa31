-- Historical 95% value at risk and expected shortfall of each portfolio's daily PnL.
WITH v AS (
    SELECT portfolio_id, position_daily_pnl AS x,
           row_number() OVER (PARTITION BY portfolio_id ORDER BY position_daily_pnl) AS k,
           count(*) OVER (PARTITION BY portfolio_id) AS n
    FROM fact_portfolio_pnl WHERE position_daily_pnl IS NOT NULL
)
SELECT portfolio_id, max(n) AS observations,
       -max(x) FILTER (WHERE k = CAST(ceil(0.05 * n) AS BIGINT)) AS var_95,
       -avg(CAST(x AS DOUBLE)) FILTER (WHERE k <= CAST(ceil(0.05 * n) AS BIGINT)) AS expected_shortfall_95
FROM v GROUP BY portfolio_id

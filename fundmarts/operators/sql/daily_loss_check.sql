-- Dates whose PnL over all portfolios is strictly below minus 100,000,000.
SELECT pnl_date, sum(position_daily_pnl) AS total_daily_pnl
FROM fact_portfolio_pnl
GROUP BY pnl_date
HAVING sum(position_daily_pnl) < -100000000

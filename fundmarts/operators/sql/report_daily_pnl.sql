-- Each portfolio's five most recent PnL days with BM_SP500 month and year-to-date returns.
WITH recent AS (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY pnl_date DESC NULLS FIRST) AS k
    FROM fact_portfolio_pnl
)
SELECT r.portfolio_id, r.portfolio_name, r.strategy, r.pnl_date, r.fiscal_quarter, r.position_daily_pnl,
       r.cumulative_pnl, r.total_market_value, r.num_positions, r.total_traded_notional, r.total_commissions,
       r.num_trades, b.benchmark_name, b.return_mtd AS benchmark_return_mtd, b.return_ytd AS benchmark_return_ytd,
       CASE WHEN r.total_market_value <> 0
            THEN CAST(r.position_daily_pnl AS DOUBLE) / CAST(r.total_market_value AS DOUBLE) ELSE 0.0 END AS daily_return_pct
FROM recent r
LEFT JOIN stg_benchmarks b ON b.benchmark_date = r.pnl_date AND b.benchmark_id = 'BM_SP500'
WHERE r.k <= 5
ORDER BY r.portfolio_id, r.pnl_date DESC

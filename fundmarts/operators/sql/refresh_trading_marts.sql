-- Row counts of the trading slice.
SELECT 'stg_portfolios' AS model, count(*) AS row_count FROM stg_portfolios
UNION ALL
SELECT 'stg_positions' AS model, count(*) AS row_count FROM stg_positions
UNION ALL
SELECT 'stg_trades' AS model, count(*) AS row_count FROM stg_trades
UNION ALL
SELECT 'stg_instruments' AS model, count(*) AS row_count FROM stg_instruments
UNION ALL
SELECT 'stg_counterparties' AS model, count(*) AS row_count FROM stg_counterparties
UNION ALL
SELECT 'stg_benchmarks' AS model, count(*) AS row_count FROM stg_benchmarks
UNION ALL
SELECT 'stg_dates' AS model, count(*) AS row_count FROM stg_dates
UNION ALL
SELECT 'int_trade_enriched' AS model, count(*) AS row_count FROM int_trade_enriched
UNION ALL
SELECT 'int_daily_positions' AS model, count(*) AS row_count FROM int_daily_positions
UNION ALL
SELECT 'fact_portfolio_pnl' AS model, count(*) AS row_count FROM fact_portfolio_pnl
UNION ALL
SELECT 'fact_trade_activity' AS model, count(*) AS row_count FROM fact_trade_activity
UNION ALL
SELECT 'report_daily_pnl' AS model, count(*) AS row_count FROM report_daily_pnl

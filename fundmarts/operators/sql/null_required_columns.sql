-- NULL counts of the staged columns declared never NULL.
SELECT 'stg_portfolios' AS model, 'portfolio_id' AS column_name, count(*) FILTER (WHERE portfolio_id IS NULL) AS null_rows FROM stg_portfolios
UNION ALL
SELECT 'stg_portfolios' AS model, 'fund_id' AS column_name, count(*) FILTER (WHERE fund_id IS NULL) AS null_rows FROM stg_portfolios
UNION ALL
SELECT 'stg_positions' AS model, 'position_id' AS column_name, count(*) FILTER (WHERE position_id IS NULL) AS null_rows FROM stg_positions
UNION ALL
SELECT 'stg_positions' AS model, 'portfolio_id' AS column_name, count(*) FILTER (WHERE portfolio_id IS NULL) AS null_rows FROM stg_positions
UNION ALL
SELECT 'stg_trades' AS model, 'trade_id' AS column_name, count(*) FILTER (WHERE trade_id IS NULL) AS null_rows FROM stg_trades
UNION ALL
SELECT 'stg_trades' AS model, 'portfolio_id' AS column_name, count(*) FILTER (WHERE portfolio_id IS NULL) AS null_rows FROM stg_trades
UNION ALL
SELECT 'stg_trades' AS model, 'instrument_id' AS column_name, count(*) FILTER (WHERE instrument_id IS NULL) AS null_rows FROM stg_trades
UNION ALL
SELECT 'stg_instruments' AS model, 'instrument_id' AS column_name, count(*) FILTER (WHERE instrument_id IS NULL) AS null_rows FROM stg_instruments
UNION ALL
SELECT 'stg_counterparties' AS model, 'counterparty_id' AS column_name, count(*) FILTER (WHERE counterparty_id IS NULL) AS null_rows FROM stg_counterparties
UNION ALL
SELECT 'stg_cashflows' AS model, 'cashflow_id' AS column_name, count(*) FILTER (WHERE cashflow_id IS NULL) AS null_rows FROM stg_cashflows
UNION ALL
SELECT 'stg_cashflows' AS model, 'fund_id' AS column_name, count(*) FILTER (WHERE fund_id IS NULL) AS null_rows FROM stg_cashflows
UNION ALL
SELECT 'stg_cashflows' AS model, 'portfolio_id' AS column_name, count(*) FILTER (WHERE portfolio_id IS NULL) AS null_rows FROM stg_cashflows
UNION ALL
SELECT 'stg_valuations' AS model, 'valuation_id' AS column_name, count(*) FILTER (WHERE valuation_id IS NULL) AS null_rows FROM stg_valuations
UNION ALL
SELECT 'stg_valuations' AS model, 'portfolio_id' AS column_name, count(*) FILTER (WHERE portfolio_id IS NULL) AS null_rows FROM stg_valuations
UNION ALL
SELECT 'stg_benchmarks' AS model, 'benchmark_id' AS column_name, count(*) FILTER (WHERE benchmark_id IS NULL) AS null_rows FROM stg_benchmarks
UNION ALL
SELECT 'stg_benchmarks' AS model, 'benchmark_date' AS column_name, count(*) FILTER (WHERE benchmark_date IS NULL) AS null_rows FROM stg_benchmarks
UNION ALL
SELECT 'stg_fund_structures' AS model, 'fund_id' AS column_name, count(*) FILTER (WHERE fund_id IS NULL) AS null_rows FROM stg_fund_structures
UNION ALL
SELECT 'stg_dates' AS model, 'date_day' AS column_name, count(*) FILTER (WHERE date_day IS NULL) AS null_rows FROM stg_dates

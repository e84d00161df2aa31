-- Rows read from each raw table.
SELECT 'raw_portfolios' AS table_name, count(*) AS row_count FROM raw_portfolios
UNION ALL
SELECT 'raw_positions' AS table_name, count(*) AS row_count FROM raw_positions
UNION ALL
SELECT 'raw_trades' AS table_name, count(*) AS row_count FROM raw_trades
UNION ALL
SELECT 'raw_instruments' AS table_name, count(*) AS row_count FROM raw_instruments
UNION ALL
SELECT 'raw_counterparties' AS table_name, count(*) AS row_count FROM raw_counterparties
UNION ALL
SELECT 'raw_cashflows' AS table_name, count(*) AS row_count FROM raw_cashflows
UNION ALL
SELECT 'raw_valuations' AS table_name, count(*) AS row_count FROM raw_valuations
UNION ALL
SELECT 'raw_benchmarks' AS table_name, count(*) AS row_count FROM raw_benchmarks
UNION ALL
SELECT 'raw_fund_structures' AS table_name, count(*) AS row_count FROM raw_fund_structures
UNION ALL
SELECT 'raw_dates' AS table_name, count(*) AS row_count FROM raw_dates

-- Violation counts of the raw tables' declared key checks.
SELECT 'raw_portfolios' AS table_name, 'portfolio_id' AS column_name, 'not_null' AS check_type, count(*) FILTER (WHERE portfolio_id IS NULL) AS failures FROM raw_portfolios
UNION ALL
SELECT 'raw_portfolios', 'portfolio_id', 'unique', (SELECT count(*) FROM (SELECT portfolio_id FROM raw_portfolios WHERE portfolio_id IS NOT NULL GROUP BY portfolio_id HAVING count(*) > 1)) FROM (SELECT 1)
UNION ALL
SELECT 'raw_positions' AS table_name, 'position_id' AS column_name, 'not_null' AS check_type, count(*) FILTER (WHERE position_id IS NULL) AS failures FROM raw_positions
UNION ALL
SELECT 'raw_positions', 'position_id', 'unique', (SELECT count(*) FROM (SELECT position_id FROM raw_positions WHERE position_id IS NOT NULL GROUP BY position_id HAVING count(*) > 1)) FROM (SELECT 1)
UNION ALL
SELECT 'raw_trades' AS table_name, 'trade_id' AS column_name, 'not_null' AS check_type, count(*) FILTER (WHERE trade_id IS NULL) AS failures FROM raw_trades
UNION ALL
SELECT 'raw_trades', 'trade_id', 'unique', (SELECT count(*) FROM (SELECT trade_id FROM raw_trades WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1)) FROM (SELECT 1)
UNION ALL
SELECT 'raw_instruments' AS table_name, 'instrument_id' AS column_name, 'not_null' AS check_type, count(*) FILTER (WHERE instrument_id IS NULL) AS failures FROM raw_instruments
UNION ALL
SELECT 'raw_instruments', 'instrument_id', 'unique', (SELECT count(*) FROM (SELECT instrument_id FROM raw_instruments WHERE instrument_id IS NOT NULL GROUP BY instrument_id HAVING count(*) > 1)) FROM (SELECT 1)
UNION ALL
SELECT 'raw_counterparties' AS table_name, 'counterparty_id' AS column_name, 'not_null' AS check_type, count(*) FILTER (WHERE counterparty_id IS NULL) AS failures FROM raw_counterparties
UNION ALL
SELECT 'raw_counterparties', 'counterparty_id', 'unique', (SELECT count(*) FROM (SELECT counterparty_id FROM raw_counterparties WHERE counterparty_id IS NOT NULL GROUP BY counterparty_id HAVING count(*) > 1)) FROM (SELECT 1)
UNION ALL
SELECT 'raw_cashflows' AS table_name, 'cashflow_id' AS column_name, 'not_null' AS check_type, count(*) FILTER (WHERE cashflow_id IS NULL) AS failures FROM raw_cashflows
UNION ALL
SELECT 'raw_cashflows', 'cashflow_id', 'unique', (SELECT count(*) FROM (SELECT cashflow_id FROM raw_cashflows WHERE cashflow_id IS NOT NULL GROUP BY cashflow_id HAVING count(*) > 1)) FROM (SELECT 1)
UNION ALL
SELECT 'raw_valuations' AS table_name, 'valuation_id' AS column_name, 'not_null' AS check_type, count(*) FILTER (WHERE valuation_id IS NULL) AS failures FROM raw_valuations
UNION ALL
SELECT 'raw_valuations', 'valuation_id', 'unique', (SELECT count(*) FROM (SELECT valuation_id FROM raw_valuations WHERE valuation_id IS NOT NULL GROUP BY valuation_id HAVING count(*) > 1)) FROM (SELECT 1)
UNION ALL
SELECT 'raw_benchmarks' AS table_name, 'benchmark_id' AS column_name, 'not_null' AS check_type, count(*) FILTER (WHERE benchmark_id IS NULL) AS failures FROM raw_benchmarks
UNION ALL
SELECT 'raw_fund_structures' AS table_name, 'fund_id' AS column_name, 'not_null' AS check_type, count(*) FILTER (WHERE fund_id IS NULL) AS failures FROM raw_fund_structures
UNION ALL
SELECT 'raw_fund_structures', 'fund_id', 'unique', (SELECT count(*) FROM (SELECT fund_id FROM raw_fund_structures WHERE fund_id IS NOT NULL GROUP BY fund_id HAVING count(*) > 1)) FROM (SELECT 1)
UNION ALL
SELECT 'raw_dates' AS table_name, 'date_day' AS column_name, 'not_null' AS check_type, count(*) FILTER (WHERE date_day IS NULL) AS failures FROM raw_dates
UNION ALL
SELECT 'raw_dates', 'date_day', 'unique', (SELECT count(*) FROM (SELECT date_day FROM raw_dates WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1)) FROM (SELECT 1)

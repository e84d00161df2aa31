-- Key values occurring more than once in the staged models declared unique.
SELECT 'stg_portfolios' AS model, 'portfolio_id' AS key_column, portfolio_id AS key_value, count(*) AS occurrences
FROM stg_portfolios WHERE portfolio_id IS NOT NULL GROUP BY portfolio_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_positions' AS model, 'position_id' AS key_column, position_id AS key_value, count(*) AS occurrences
FROM stg_positions WHERE position_id IS NOT NULL GROUP BY position_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_trades' AS model, 'trade_id' AS key_column, trade_id AS key_value, count(*) AS occurrences
FROM stg_trades WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_instruments' AS model, 'instrument_id' AS key_column, instrument_id AS key_value, count(*) AS occurrences
FROM stg_instruments WHERE instrument_id IS NOT NULL GROUP BY instrument_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_counterparties' AS model, 'counterparty_id' AS key_column, counterparty_id AS key_value, count(*) AS occurrences
FROM stg_counterparties WHERE counterparty_id IS NOT NULL GROUP BY counterparty_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_cashflows' AS model, 'cashflow_id' AS key_column, cashflow_id AS key_value, count(*) AS occurrences
FROM stg_cashflows WHERE cashflow_id IS NOT NULL GROUP BY cashflow_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_valuations' AS model, 'valuation_id' AS key_column, valuation_id AS key_value, count(*) AS occurrences
FROM stg_valuations WHERE valuation_id IS NOT NULL GROUP BY valuation_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_fund_structures' AS model, 'fund_id' AS key_column, fund_id AS key_value, count(*) AS occurrences
FROM stg_fund_structures WHERE fund_id IS NOT NULL GROUP BY fund_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_dates' AS model, 'date_day' AS key_column, strftime(date_day, '%Y-%m-%d') AS key_value, count(*) AS occurrences
FROM stg_dates WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1

-- Violation counts of the 72 declared checks.
SELECT 'source' AS layer, table_name AS model, check_type, column_name, failures FROM source_key_checks
UNION ALL
SELECT 'staging', 'stg_portfolios', 'unique', 'portfolio_id', (SELECT count(*) FROM (SELECT portfolio_id FROM stg_portfolios WHERE portfolio_id IS NOT NULL GROUP BY portfolio_id HAVING count(*) > 1))
UNION ALL
SELECT 'staging', 'stg_positions', 'unique', 'position_id', (SELECT count(*) FROM (SELECT position_id FROM stg_positions WHERE position_id IS NOT NULL GROUP BY position_id HAVING count(*) > 1))
UNION ALL
SELECT 'staging', 'stg_trades', 'unique', 'trade_id', (SELECT count(*) FROM (SELECT trade_id FROM stg_trades WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1))
UNION ALL
SELECT 'staging', 'stg_instruments', 'unique', 'instrument_id', (SELECT count(*) FROM (SELECT instrument_id FROM stg_instruments WHERE instrument_id IS NOT NULL GROUP BY instrument_id HAVING count(*) > 1))
UNION ALL
SELECT 'staging', 'stg_counterparties', 'unique', 'counterparty_id', (SELECT count(*) FROM (SELECT counterparty_id FROM stg_counterparties WHERE counterparty_id IS NOT NULL GROUP BY counterparty_id HAVING count(*) > 1))
UNION ALL
SELECT 'staging', 'stg_cashflows', 'unique', 'cashflow_id', (SELECT count(*) FROM (SELECT cashflow_id FROM stg_cashflows WHERE cashflow_id IS NOT NULL GROUP BY cashflow_id HAVING count(*) > 1))
UNION ALL
SELECT 'staging', 'stg_valuations', 'unique', 'valuation_id', (SELECT count(*) FROM (SELECT valuation_id FROM stg_valuations WHERE valuation_id IS NOT NULL GROUP BY valuation_id HAVING count(*) > 1))
UNION ALL
SELECT 'staging', 'stg_fund_structures', 'unique', 'fund_id', (SELECT count(*) FROM (SELECT fund_id FROM stg_fund_structures WHERE fund_id IS NOT NULL GROUP BY fund_id HAVING count(*) > 1))
UNION ALL
SELECT 'staging', 'stg_dates', 'unique', 'date_day', (SELECT count(*) FROM (SELECT date_day FROM stg_dates WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1))
UNION ALL
SELECT 'staging', model, 'not_null', column_name, null_rows FROM null_required_columns
UNION ALL
SELECT 'staging', 'stg_positions', 'relationships', 'portfolio_id', (SELECT count(*) FROM orphan_positions)
UNION ALL
SELECT 'intermediate', 'int_trade_enriched', 'unique', 'trade_id', (SELECT count(*) FROM (SELECT trade_id FROM int_trade_enriched WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1))
UNION ALL
SELECT 'intermediate', 'int_trade_enriched', 'not_null', 'trade_id', (SELECT count(*) FROM int_trade_enriched WHERE trade_id IS NULL)
UNION ALL
SELECT 'intermediate', 'int_daily_positions', 'not_null', 'position_id', (SELECT count(*) FROM int_daily_positions WHERE position_id IS NULL)
UNION ALL
SELECT 'intermediate', 'int_cashflow_enriched', 'unique', 'cashflow_id', (SELECT count(*) FROM (SELECT cashflow_id FROM int_cashflow_enriched WHERE cashflow_id IS NOT NULL GROUP BY cashflow_id HAVING count(*) > 1))
UNION ALL
SELECT 'intermediate', 'int_cashflow_enriched', 'not_null', 'cashflow_id', (SELECT count(*) FROM int_cashflow_enriched WHERE cashflow_id IS NULL)
UNION ALL
SELECT 'intermediate', 'int_valuation_enriched', 'not_null', 'valuation_id', (SELECT count(*) FROM int_valuation_enriched WHERE valuation_id IS NULL)
UNION ALL
SELECT 'intermediate', 'int_benchmark_returns', 'not_null', 'benchmark_id', (SELECT count(*) FROM int_benchmark_returns WHERE benchmark_id IS NULL)
UNION ALL
SELECT 'intermediate', 'int_fund_nav', 'not_null', 'fund_id', (SELECT count(*) FROM int_fund_nav WHERE fund_id IS NULL)
UNION ALL
SELECT 'intermediate', 'int_portfolio_attribution', 'not_null', 'portfolio_id', (SELECT count(*) FROM int_portfolio_attribution WHERE portfolio_id IS NULL)
UNION ALL
SELECT 'intermediate', 'int_irr_calculations', 'not_null', 'portfolio_id', (SELECT count(*) FROM int_irr_calculations WHERE portfolio_id IS NULL)
UNION ALL
SELECT 'intermediate', 'int_irr_calculations', 'not_null', 'fund_id', (SELECT count(*) FROM int_irr_calculations WHERE fund_id IS NULL)
UNION ALL
SELECT 'mart', 'fact_portfolio_summary', 'not_null', 'portfolio_id', (SELECT count(*) FROM fact_portfolio_summary WHERE portfolio_id IS NULL)
UNION ALL
SELECT 'mart', 'fact_portfolio_summary', 'not_null', 'position_date', (SELECT count(*) FROM fact_portfolio_summary WHERE position_date IS NULL)
UNION ALL
SELECT 'mart', 'report_portfolio_overview', 'not_null', 'portfolio_id', (SELECT count(*) FROM report_portfolio_overview WHERE portfolio_id IS NULL)
UNION ALL
SELECT 'mart', 'fact_portfolio_pnl', 'not_null', 'portfolio_id', (SELECT count(*) FROM fact_portfolio_pnl WHERE portfolio_id IS NULL)
UNION ALL
SELECT 'mart', 'fact_portfolio_pnl', 'not_null', 'pnl_date', (SELECT count(*) FROM fact_portfolio_pnl WHERE pnl_date IS NULL)
UNION ALL
SELECT 'mart', 'fact_trade_activity', 'unique', 'trade_id', (SELECT count(*) FROM (SELECT trade_id FROM fact_trade_activity WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1))
UNION ALL
SELECT 'mart', 'fact_trade_activity', 'not_null', 'trade_id', (SELECT count(*) FROM fact_trade_activity WHERE trade_id IS NULL)
UNION ALL
SELECT 'mart', 'report_daily_pnl', 'not_null', 'portfolio_id', (SELECT count(*) FROM report_daily_pnl WHERE portfolio_id IS NULL)
UNION ALL
SELECT 'mart', 'fact_fund_performance', 'not_null', 'fund_id', (SELECT count(*) FROM fact_fund_performance WHERE fund_id IS NULL)
UNION ALL
SELECT 'mart', 'fact_cashflow_waterfall', 'not_null', 'cashflow_id', (SELECT count(*) FROM fact_cashflow_waterfall WHERE cashflow_id IS NULL)
UNION ALL
SELECT 'mart', 'fact_portfolio_attribution', 'not_null', 'portfolio_id', (SELECT count(*) FROM fact_portfolio_attribution WHERE portfolio_id IS NULL)
UNION ALL
SELECT 'mart', 'report_ic_dashboard', 'not_null', 'fund_id', (SELECT count(*) FROM report_ic_dashboard WHERE fund_id IS NULL)
UNION ALL
SELECT 'mart', 'report_lp_quarterly', 'not_null', 'fund_id', (SELECT count(*) FROM report_lp_quarterly WHERE fund_id IS NULL)
UNION ALL
SELECT 'mart', 'fact_portfolio_pnl', 'daily_loss', 'position_daily_pnl', (SELECT count(*) FROM daily_loss_check)

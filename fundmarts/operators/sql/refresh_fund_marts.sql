-- Row counts of the fund slice.
SELECT 'stg_portfolios' AS model, count(*) AS row_count FROM stg_portfolios
UNION ALL
SELECT 'stg_positions' AS model, count(*) AS row_count FROM stg_positions
UNION ALL
SELECT 'stg_instruments' AS model, count(*) AS row_count FROM stg_instruments
UNION ALL
SELECT 'stg_cashflows' AS model, count(*) AS row_count FROM stg_cashflows
UNION ALL
SELECT 'stg_valuations' AS model, count(*) AS row_count FROM stg_valuations
UNION ALL
SELECT 'stg_benchmarks' AS model, count(*) AS row_count FROM stg_benchmarks
UNION ALL
SELECT 'stg_fund_structures' AS model, count(*) AS row_count FROM stg_fund_structures
UNION ALL
SELECT 'stg_dates' AS model, count(*) AS row_count FROM stg_dates
UNION ALL
SELECT 'int_cashflow_enriched' AS model, count(*) AS row_count FROM int_cashflow_enriched
UNION ALL
SELECT 'int_valuation_enriched' AS model, count(*) AS row_count FROM int_valuation_enriched
UNION ALL
SELECT 'int_benchmark_returns' AS model, count(*) AS row_count FROM int_benchmark_returns
UNION ALL
SELECT 'int_fund_nav' AS model, count(*) AS row_count FROM int_fund_nav
UNION ALL
SELECT 'int_portfolio_attribution' AS model, count(*) AS row_count FROM int_portfolio_attribution
UNION ALL
SELECT 'int_irr_calculations' AS model, count(*) AS row_count FROM int_irr_calculations
UNION ALL
SELECT 'fact_portfolio_summary' AS model, count(*) AS row_count FROM fact_portfolio_summary
UNION ALL
SELECT 'fact_fund_performance' AS model, count(*) AS row_count FROM fact_fund_performance
UNION ALL
SELECT 'fact_cashflow_waterfall' AS model, count(*) AS row_count FROM fact_cashflow_waterfall
UNION ALL
SELECT 'fact_portfolio_attribution' AS model, count(*) AS row_count FROM fact_portfolio_attribution
UNION ALL
SELECT 'report_ic_dashboard' AS model, count(*) AS row_count FROM report_ic_dashboard
UNION ALL
SELECT 'report_lp_quarterly' AS model, count(*) AS row_count FROM report_lp_quarterly

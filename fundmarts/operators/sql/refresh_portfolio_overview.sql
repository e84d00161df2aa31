-- Row counts of the portfolio valuation slice.
SELECT 'stg_portfolios' AS model, count(*) AS row_count FROM stg_portfolios
UNION ALL
SELECT 'stg_positions' AS model, count(*) AS row_count FROM stg_positions
UNION ALL
SELECT 'fact_portfolio_summary' AS model, count(*) AS row_count FROM fact_portfolio_summary
UNION ALL
SELECT 'report_portfolio_overview' AS model, count(*) AS row_count FROM report_portfolio_overview

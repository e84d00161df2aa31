-- Active portfolios, text cut to declared widths, fiscal quarter of inception.
SELECT DISTINCT
    substring(portfolio_id, 1, 10) AS portfolio_id,
    substring(portfolio_name, 1, 100) AS portfolio_name,
    substring(strategy, 1, 50) AS strategy,
    inception_date,
    substring(fund_id, 1, 10) AS fund_id,
    substring(manager_name, 1, 100) AS manager_name,
    is_active,
    CASE WHEN month(inception_date) BETWEEN 7 AND 9 THEN 'Q1'
         WHEN month(inception_date) BETWEEN 10 AND 12 THEN 'Q2'
         WHEN month(inception_date) BETWEEN 1 AND 3 THEN 'Q3'
         WHEN month(inception_date) BETWEEN 4 AND 6 THEN 'Q4' END AS inception_fiscal_quarter
FROM raw_portfolios
WHERE is_active IS TRUE

-- Cashflows with fiscal quarter and calendar year.
SELECT DISTINCT
    cashflow_id, fund_id, portfolio_id, cashflow_date, cashflow_type, amount, currency, description, investor_id,
    CASE WHEN month(cashflow_date) BETWEEN 7 AND 9 THEN 'Q1'
         WHEN month(cashflow_date) BETWEEN 10 AND 12 THEN 'Q2'
         WHEN month(cashflow_date) BETWEEN 1 AND 3 THEN 'Q3'
         WHEN month(cashflow_date) BETWEEN 4 AND 6 THEN 'Q4' END AS cashflow_fiscal_quarter,
    CAST(year(cashflow_date) AS INTEGER) AS cashflow_year
FROM raw_cashflows

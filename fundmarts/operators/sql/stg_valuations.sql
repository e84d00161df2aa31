-- Valuations with fiscal quarter; restatements stay.
SELECT DISTINCT
    valuation_id, portfolio_id, valuation_date, gross_asset_value, net_asset_value, total_liabilities,
    unrealized_pnl, realized_pnl, valuation_method,
    CASE WHEN month(valuation_date) BETWEEN 7 AND 9 THEN 'Q1'
         WHEN month(valuation_date) BETWEEN 10 AND 12 THEN 'Q2'
         WHEN month(valuation_date) BETWEEN 1 AND 3 THEN 'Q3'
         WHEN month(valuation_date) BETWEEN 4 AND 6 THEN 'Q4' END AS valuation_fiscal_quarter
FROM raw_valuations

-- Lifetime invested, distributed and terminal value per fund and portfolio with multiples and annualised multiple.
WITH flows AS (
    SELECT fund_id, portfolio_id, cashflow_date AS flow_date, cashflow_type AS flow_type,
           CASE WHEN cashflow_type IN ('capital_call', 'management_fee') THEN -abs(amount)
                WHEN cashflow_type = 'distribution' THEN abs(amount) ELSE amount END AS amount
    FROM stg_cashflows
    UNION ALL
    SELECT p.fund_id, v.portfolio_id, v.valuation_date, 'terminal_value', v.net_asset_value
    FROM stg_portfolios p JOIN stg_valuations v ON v.portfolio_id = p.portfolio_id
    WHERE v.valuation_date = (SELECT max(x.valuation_date) FROM stg_valuations x WHERE x.portfolio_id = v.portfolio_id)
), totals AS (
    SELECT fund_id, portfolio_id, min(flow_date) AS first_cashflow_date, max(flow_date) AS last_cashflow_date,
           sum(CASE WHEN flow_type = 'capital_call' THEN abs(amount) ELSE 0 END) AS total_invested,
           sum(CASE WHEN flow_type = 'distribution' THEN amount ELSE 0 END) AS total_distributed,
           sum(CASE WHEN flow_type = 'terminal_value' THEN amount ELSE 0 END) AS terminal_value,
           sum(amount) AS net_cashflow
    FROM flows GROUP BY fund_id, portfolio_id
), multiples AS (
    SELECT fund_id, portfolio_id, first_cashflow_date, last_cashflow_date,
           CAST(last_cashflow_date - first_cashflow_date AS INTEGER) AS investment_days,
           CAST(last_cashflow_date - first_cashflow_date AS DOUBLE) / 365.25::DOUBLE AS investment_years,
           total_invested, total_distributed, terminal_value, net_cashflow,
           CASE WHEN total_invested > 0 THEN CAST(total_distributed + terminal_value AS DOUBLE) / CAST(total_invested AS DOUBLE) END AS tvpi,
           CASE WHEN total_invested > 0 THEN CAST(total_distributed AS DOUBLE) / CAST(total_invested AS DOUBLE) END AS dpi,
           CASE WHEN total_invested > 0 THEN CAST(terminal_value AS DOUBLE) / CAST(total_invested AS DOUBLE) END AS rvpi
    FROM totals
)
SELECT *,
       CASE WHEN total_invested > 0 AND investment_years > 0 AND tvpi >= 0
                 AND isfinite(pow(tvpi, 1.0 / investment_years))
            THEN pow(tvpi, 1.0 / investment_years) - 1 END AS approx_irr
FROM multiples

-- Active portfolios whose latest valuation is over 120 days old today, or missing.
WITH active AS (
    SELECT portfolio_id, max(fund_id) AS fund_id FROM stg_portfolios GROUP BY portfolio_id
), latest AS (
    SELECT a.portfolio_id, a.fund_id,
           (SELECT max(v.valuation_date) FROM stg_valuations v WHERE v.portfolio_id = a.portfolio_id) AS latest_valuation_date
    FROM active a
)
SELECT portfolio_id, fund_id, latest_valuation_date, CAST(current_date - latest_valuation_date AS INTEGER) AS age_days
FROM latest
WHERE latest_valuation_date IS NULL OR current_date - latest_valuation_date > 120

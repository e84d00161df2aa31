-- Quarter-end fund NAV in USD at the latest rate on or before the quarter-end, and its share of all funds.
WITH rated AS (
    SELECT n.fund_id, n.as_of_date, f.fund_currency, n.fund_nav,
           CASE WHEN f.fund_currency = 'USD' THEN 1 ELSE (
               SELECT max_by(r.rate, r.rate_date) FROM raw_fx_rates r
               WHERE r.base_currency = f.fund_currency AND r.quote_currency = 'USD' AND r.rate IS NOT NULL AND r.rate_date <= n.as_of_date
           ) END AS rate
    FROM asof_fund_nav n LEFT JOIN stg_fund_structures f ON f.fund_id = n.fund_id
), valued AS (
    SELECT *, fund_nav::DOUBLE * rate::DOUBLE AS reporting_nav FROM rated
), totals AS (
    SELECT *, sum(reporting_nav) OVER (PARTITION BY as_of_date) AS total_nav FROM valued
)
SELECT *, CASE WHEN total_nav <> 0 THEN reporting_nav / total_nav END AS share FROM totals

-- Fund NAV on each calendar quarter-end from 2019-03-31 to 2024-12-31, carrying valuations forward.
WITH quarter_ends AS (
    SELECT DISTINCT date_day AS as_of_date FROM stg_dates
    WHERE is_quarter_end AND date_day BETWEEN DATE '2019-03-31' AND DATE '2024-12-31'
), owners AS (
    SELECT DISTINCT portfolio_id, fund_id FROM stg_portfolios WHERE fund_id IS NOT NULL
), candidates AS (
    SELECT o.fund_id, o.portfolio_id, a.as_of_date, v.valuation_date, v.net_asset_value,
           row_number() OVER (PARTITION BY o.fund_id, o.portfolio_id, a.as_of_date
                              ORDER BY v.valuation_date DESC, v.valuation_id DESC) AS k
    FROM owners o
    JOIN stg_valuations v ON v.portfolio_id = o.portfolio_id
    JOIN quarter_ends a ON v.valuation_date <= a.as_of_date
)
SELECT fund_id, as_of_date, sum(net_asset_value) AS fund_nav, count(DISTINCT portfolio_id) AS num_portfolios,
       min(valuation_date) AS oldest_valuation_date
FROM candidates WHERE k = 1
GROUP BY fund_id, as_of_date

-- Positions and their previous snapshots in USD, each at the latest rate on or before its own date.
WITH rated AS (
    SELECT p.*, CASE WHEN p.currency = 'USD' THEN 1 ELSE (
               SELECT max_by(r.rate, r.rate_date) FROM raw_fx_rates r
               WHERE r.base_currency = p.currency AND r.quote_currency = 'USD' AND r.rate IS NOT NULL AND r.rate_date <= p.position_date
           ) END::DOUBLE AS rate
    FROM int_daily_positions p
), paired AS (
    SELECT *, lag(rate) OVER (PARTITION BY portfolio_id, instrument_id
                              ORDER BY position_date, position_id, market_value, quantity, cost_basis, currency) AS prev_rate
    FROM rated
), converted AS (
    SELECT portfolio_id, position_date, market_value * rate AS value,
           CASE WHEN prev_market_value IS NULL THEN cost_basis * rate ELSE prev_market_value * prev_rate END AS previous,
           rate IS NOT NULL AND (prev_market_value IS NULL OR prev_rate IS NOT NULL) AS ok
    FROM paired
)
SELECT portfolio_id, position_date, sum(value) FILTER (ok) AS market_value, sum(value - previous) FILTER (ok) AS pnl,
       count(*) FILTER (NOT ok) AS unconverted_positions
FROM converted GROUP BY portfolio_id, position_date

-- Raw trades failing a key check, with the first failing reason.
SELECT * FROM (
    SELECT t.*,
           CASE WHEN t.portfolio_id IS NULL THEN 'missing_portfolio_id'
                WHEN t.instrument_id IS NULL THEN 'missing_instrument_id'
                WHEN NOT EXISTS (SELECT 1 FROM raw_portfolios p WHERE p.portfolio_id = t.portfolio_id) THEN 'unknown_portfolio'
                WHEN NOT EXISTS (SELECT 1 FROM raw_instruments i WHERE i.instrument_id = t.instrument_id) THEN 'unknown_instrument'
           END AS reason
    FROM raw_trades t
) WHERE reason IS NOT NULL

-- Latest snapshot per portfolio and instrument by position date, then position id.
SELECT portfolio_id, instrument_id, position_id, position_date, quantity, market_value, cost_basis, currency, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id, instrument_id
                                 ORDER BY position_date DESC, position_id DESC, quantity DESC NULLS LAST,
                                          market_value DESC NULLS LAST, cost_basis DESC NULLS LAST,
                                          currency DESC NULLS LAST, loaded_at DESC NULLS LAST) AS k
    FROM raw_positions
    WHERE portfolio_id IS NOT NULL AND instrument_id IS NOT NULL AND position_date IS NOT NULL
) WHERE k = 1

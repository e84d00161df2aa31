-- Position snapshots with unrealized gain and return over absolute cost.
SELECT DISTINCT
    position_id, portfolio_id, instrument_id, position_date, quantity, market_value, cost_basis, currency,
    market_value - cost_basis AS unrealized_gain_loss,
    CASE WHEN cost_basis IS NULL OR cost_basis = 0 THEN 0.0
         ELSE CAST(market_value - cost_basis AS DOUBLE) / CAST(abs(cost_basis) AS DOUBLE) END AS unrealized_return_pct
FROM raw_positions

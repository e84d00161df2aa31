-- Holdings totals per active portfolio and snapshot date.
SELECT p.portfolio_id, p.portfolio_name, p.strategy, p.fund_id, p.manager_name, s.position_date,
       count(DISTINCT s.instrument_id) AS num_positions,
       sum(s.market_value) AS total_market_value,
       sum(s.cost_basis) AS total_cost_basis,
       sum(s.unrealized_gain_loss) AS total_unrealized_pnl,
       CASE WHEN sum(s.cost_basis) <> 0
            THEN CAST(sum(s.unrealized_gain_loss) AS DOUBLE) / CAST(abs(sum(s.cost_basis)) AS DOUBLE) ELSE 0.0 END AS portfolio_return_pct,
       max(s.market_value) AS largest_position_mv,
       min(s.market_value) AS smallest_position_mv
FROM stg_portfolios p JOIN stg_positions s ON s.portfolio_id = p.portfolio_id
GROUP BY p.portfolio_id, p.portfolio_name, p.strategy, p.fund_id, p.manager_name, s.position_date

-- Market value and unrealized gain per portfolio, date and sector, with totals joined back.
WITH joined AS (
    SELECT s.portfolio_id, p.portfolio_name, p.strategy, p.fund_id, s.position_date, i.sector, s.instrument_id,
           s.market_value, s.unrealized_gain_loss
    FROM stg_positions s
    JOIN stg_instruments i ON i.instrument_id = s.instrument_id
    JOIN stg_portfolios p ON p.portfolio_id = s.portfolio_id
), sectors AS (
    SELECT portfolio_id, portfolio_name, strategy, fund_id, position_date, sector,
           sum(market_value) AS sector_mv, sum(unrealized_gain_loss) AS sector_ugl,
           count(DISTINCT instrument_id) AS num_instruments
    FROM joined GROUP BY portfolio_id, portfolio_name, strategy, fund_id, position_date, sector
), totals AS (
    SELECT portfolio_id, position_date, sum(market_value) AS total_portfolio_mv,
           sum(unrealized_gain_loss) AS total_portfolio_ugl
    FROM joined GROUP BY portfolio_id, position_date
)
SELECT s.*, t.total_portfolio_mv, t.total_portfolio_ugl,
       CASE WHEN t.total_portfolio_mv <> 0 THEN CAST(s.sector_mv AS DOUBLE) / CAST(t.total_portfolio_mv AS DOUBLE) ELSE 0.0 END AS sector_weight,
       CASE WHEN t.total_portfolio_ugl <> 0 THEN CAST(s.sector_ugl AS DOUBLE) / CAST(t.total_portfolio_ugl AS DOUBLE) ELSE 0.0 END AS sector_contribution
FROM sectors s JOIN totals t ON t.portfolio_id = s.portfolio_id AND t.position_date = s.position_date

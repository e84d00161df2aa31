-- Calendar-day positions with previous market value, daily PnL and weight in the portfolio.
WITH joined AS (
    SELECT s.position_id, s.portfolio_id, s.instrument_id, s.position_date, s.quantity, s.market_value,
           s.cost_basis, s.unrealized_gain_loss, s.unrealized_return_pct, s.currency, i.instrument_name,
           i.instrument_type, i.sector, i.liquidity_class, p.portfolio_name, p.strategy, p.fund_id,
           d.is_business_day, d.is_month_end, d.is_quarter_end, d.fiscal_quarter, d.fiscal_year
    FROM stg_positions s
    JOIN stg_instruments i ON i.instrument_id = s.instrument_id
    JOIN stg_portfolios p ON p.portfolio_id = s.portfolio_id
    JOIN stg_dates d ON d.date_day = s.position_date
), totals AS (
    SELECT portfolio_id, position_date, sum(market_value) AS portfolio_total_mv
    FROM joined GROUP BY portfolio_id, position_date
), lagged AS (
    SELECT j.*, lag(market_value) OVER (
        PARTITION BY portfolio_id, instrument_id
        ORDER BY position_date NULLS LAST, position_id NULLS LAST, market_value NULLS LAST, quantity NULLS LAST,
                 cost_basis NULLS LAST, currency NULLS LAST) AS prev_market_value
    FROM joined j
)
SELECT l.*, l.market_value - coalesce(l.prev_market_value, l.cost_basis) AS daily_pnl, t.portfolio_total_mv,
       CASE WHEN t.portfolio_total_mv <> 0
            THEN CAST(l.market_value AS DOUBLE) / CAST(t.portfolio_total_mv AS DOUBLE) ELSE 0.0 END AS weight_in_portfolio
FROM lagged l JOIN totals t ON t.portfolio_id = l.portfolio_id AND t.position_date = l.position_date

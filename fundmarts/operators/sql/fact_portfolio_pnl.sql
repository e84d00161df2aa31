-- Daily portfolio PnL from position changes with same-day trading measures and cumulative PnL.
WITH positions AS (
    SELECT portfolio_id, portfolio_name, strategy, fund_id, position_date AS pnl_date, fiscal_quarter, fiscal_year,
           sum(daily_pnl) AS position_daily_pnl, sum(market_value) AS total_market_value,
           count(DISTINCT instrument_id) AS num_positions
    FROM int_daily_positions
    GROUP BY portfolio_id, portfolio_name, strategy, fund_id, position_date, fiscal_quarter, fiscal_year
), trade_leg AS (
    SELECT t.portfolio_id, t.trade_date, sum(t.notional_amount) AS notional, sum(t.commission) AS commissions,
           count(*) AS n
    FROM stg_trades t
    JOIN stg_instruments i ON i.instrument_id = t.instrument_id
    JOIN stg_portfolios p ON p.portfolio_id = t.portfolio_id
    JOIN stg_dates d ON d.date_day = t.trade_date
    GROUP BY t.portfolio_id, t.trade_date
)
SELECT x.portfolio_id, x.portfolio_name, x.strategy, x.fund_id, x.pnl_date, x.fiscal_quarter, x.fiscal_year,
       x.position_daily_pnl, x.total_market_value, x.num_positions,
       coalesce(t.notional, 0) AS total_traded_notional,
       coalesce(t.commissions, 0) AS total_commissions,
       coalesce(t.n, 0) AS num_trades,
       sum(x.position_daily_pnl) OVER (PARTITION BY x.portfolio_id ORDER BY x.pnl_date, x.fund_id NULLS LAST,
                                       x.portfolio_name NULLS LAST, x.strategy NULLS LAST
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pnl
FROM positions x LEFT JOIN trade_leg t ON t.portfolio_id = x.portfolio_id AND t.trade_date = x.pnl_date

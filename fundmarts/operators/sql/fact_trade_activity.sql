-- Every settled trade on a calendar date with attributes, running notional and whole-month totals.
WITH joined AS (
    SELECT t.trade_id, t.portfolio_id, t.instrument_id, t.counterparty_id, t.trade_date, t.settlement_date,
           t.trade_type, t.quantity, t.price, t.notional_amount, t.commission, t.currency, t.settlement_days,
           i.instrument_name, i.instrument_type, i.sector, i.liquidity_class, c.counterparty_name,
           c.counterparty_type, c.credit_rating, p.portfolio_name, p.strategy, p.fund_id, p.manager_name,
           d.fiscal_quarter, d.fiscal_year, d.is_month_end, t.trade_fiscal_quarter AS computed_fiscal_quarter
    FROM stg_trades t
    JOIN stg_instruments i ON i.instrument_id = t.instrument_id
    JOIN stg_counterparties c ON c.counterparty_id = t.counterparty_id
    JOIN stg_portfolios p ON p.portfolio_id = t.portfolio_id
    JOIN stg_dates d ON d.date_day = t.trade_date
)
SELECT *,
       sum(notional_amount) OVER (
           PARTITION BY portfolio_id
           ORDER BY trade_date NULLS LAST, trade_id NULLS LAST, instrument_id NULLS LAST, counterparty_id NULLS LAST,
                    quantity NULLS LAST, notional_amount NULLS LAST, commission NULLS LAST,
                    settlement_date NULLS LAST, trade_type NULLS LAST, price NULLS LAST, currency NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_notional,
       count(*) OVER (PARTITION BY portfolio_id, year(trade_date), month(trade_date)) AS monthly_trade_count,
       sum(commission) OVER (PARTITION BY portfolio_id, year(trade_date), month(trade_date)) AS monthly_commissions
FROM joined

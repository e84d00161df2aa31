-- Settled trades with attributes; greatest trade id per portfolio, instrument and day; running notional.
WITH joined AS (
    SELECT t.trade_id, t.portfolio_id, p.portfolio_name, p.strategy, p.manager_name,
           t.instrument_id, i.instrument_name, i.instrument_type, i.sector, i.liquidity_class,
           t.counterparty_id, c.counterparty_name, c.counterparty_type, c.credit_rating,
           t.trade_date, t.settlement_date, t.trade_type, t.quantity, t.price, t.notional_amount, t.commission,
           t.currency, t.trade_fiscal_quarter AS fiscal_quarter, t.settlement_days
    FROM stg_trades t
    JOIN stg_instruments i ON i.instrument_id = t.instrument_id
    JOIN stg_counterparties c ON c.counterparty_id = t.counterparty_id
    JOIN stg_portfolios p ON p.portfolio_id = t.portfolio_id
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY portfolio_id, instrument_id, trade_date
        ORDER BY trade_id DESC NULLS LAST, portfolio_name DESC NULLS LAST, strategy DESC NULLS LAST,
                 manager_name DESC NULLS LAST, instrument_name DESC NULLS LAST, instrument_type DESC NULLS LAST,
                 sector DESC NULLS LAST, liquidity_class DESC NULLS LAST, counterparty_id DESC NULLS LAST,
                 counterparty_name DESC NULLS LAST, counterparty_type DESC NULLS LAST, credit_rating DESC NULLS LAST,
                 settlement_date DESC NULLS LAST, trade_type DESC NULLS LAST, quantity DESC NULLS LAST,
                 price DESC NULLS LAST, notional_amount DESC NULLS LAST, commission DESC NULLS LAST,
                 currency DESC NULLS LAST, fiscal_quarter DESC NULLS LAST, settlement_days DESC NULLS LAST) AS pick
    FROM joined
)
SELECT trade_id, portfolio_id, portfolio_name, strategy, manager_name, instrument_id, instrument_name,
       instrument_type, sector, liquidity_class, counterparty_id, counterparty_name, counterparty_type,
       credit_rating, trade_date, settlement_date, trade_type, quantity, price, notional_amount, commission,
       currency, fiscal_quarter, settlement_days,
       sum(notional_amount) OVER (PARTITION BY portfolio_id ORDER BY trade_date ASC NULLS LAST, trade_id, instrument_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_notional
FROM ranked
WHERE pick = 1

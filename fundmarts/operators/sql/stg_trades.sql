-- Settled trades (exact status text) with fiscal quarter and settlement days.
SELECT DISTINCT
    trade_id, portfolio_id, instrument_id, counterparty_id, trade_date, settlement_date, trade_type, quantity,
    price, notional_amount, commission, currency, status,
    CASE WHEN month(trade_date) BETWEEN 7 AND 9 THEN 'Q1'
         WHEN month(trade_date) BETWEEN 10 AND 12 THEN 'Q2'
         WHEN month(trade_date) BETWEEN 1 AND 3 THEN 'Q3'
         WHEN month(trade_date) BETWEEN 4 AND 6 THEN 'Q4' END AS trade_fiscal_quarter,
    CAST(settlement_date - trade_date AS INTEGER) AS settlement_days
FROM raw_trades
WHERE status = 'settled'

-- Deliveries that differ from the one before, numbered per trade, each valid until the next.
WITH deliveries AS (
    SELECT DISTINCT * FROM raw_trades
), compared AS (
    SELECT *, row_number() OVER w AS n,
           list_filter([
               CASE WHEN portfolio_id IS DISTINCT FROM lag(portfolio_id) OVER w THEN 'portfolio_id' END,
               CASE WHEN instrument_id IS DISTINCT FROM lag(instrument_id) OVER w THEN 'instrument_id' END,
               CASE WHEN counterparty_id IS DISTINCT FROM lag(counterparty_id) OVER w THEN 'counterparty_id' END,
               CASE WHEN trade_date IS DISTINCT FROM lag(trade_date) OVER w THEN 'trade_date' END,
               CASE WHEN settlement_date IS DISTINCT FROM lag(settlement_date) OVER w THEN 'settlement_date' END,
               CASE WHEN trade_type IS DISTINCT FROM lag(trade_type) OVER w THEN 'trade_type' END,
               CASE WHEN quantity IS DISTINCT FROM lag(quantity) OVER w THEN 'quantity' END,
               CASE WHEN price IS DISTINCT FROM lag(price) OVER w THEN 'price' END,
               CASE WHEN notional_amount IS DISTINCT FROM lag(notional_amount) OVER w THEN 'notional_amount' END,
               CASE WHEN commission IS DISTINCT FROM lag(commission) OVER w THEN 'commission' END,
               CASE WHEN currency IS DISTINCT FROM lag(currency) OVER w THEN 'currency' END,
               CASE WHEN status IS DISTINCT FROM lag(status) OVER w THEN 'status' END
           ], lambda c: c IS NOT NULL) AS changed
    FROM deliveries WINDOW w AS (PARTITION BY trade_id ORDER BY loaded_at)
)
SELECT trade_id, (row_number() OVER v)::INTEGER AS version, portfolio_id, instrument_id, counterparty_id, trade_date,
       settlement_date, trade_type, quantity, price, notional_amount, commission, currency, status,
       loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to, CASE WHEN n > 1 THEN changed END AS changed_columns
FROM compared WHERE n = 1 OR len(changed) > 0
WINDOW v AS (PARTITION BY trade_id ORDER BY loaded_at)

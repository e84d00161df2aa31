-- Purchases and sales laid out by cumulative quantity; the later trade of each overlap closes the earlier one.
WITH legs AS (
    SELECT *, trade_type = 'buy' AS bought,
           sum(quantity) OVER (PARTITION BY portfolio_id, instrument_id, trade_type = 'buy' ORDER BY trade_date, trade_id
                               ROWS UNBOUNDED PRECEDING) AS upto
    FROM merge_trade_updates
    WHERE status = 'settled' AND trade_type IN ('buy', 'sell', 'sell_short') AND quantity > 0
      AND portfolio_id IS NOT NULL AND instrument_id IS NOT NULL AND trade_date IS NOT NULL AND price IS NOT NULL
), matched AS (
    SELECT portfolio_id, instrument_id, b.price AS buy_price, s.price AS sale_price,
           CASE WHEN (b.trade_date, b.trade_id) > (s.trade_date, s.trade_id) THEN b.trade_id ELSE s.trade_id END AS trade_id,
           greatest(b.trade_date, s.trade_date) AS trade_date,
           (least(b.upto, s.upto) - greatest(b.upto - b.quantity, s.upto - s.quantity))::DECIMAL(18,4) AS closed
    FROM (FROM legs WHERE bought) b JOIN (FROM legs WHERE NOT bought) s USING (portfolio_id, instrument_id)
    WHERE b.upto - b.quantity < s.upto AND s.upto - s.quantity < b.upto
), valued AS (
    SELECT trade_id, portfolio_id, instrument_id, trade_date, sum(closed) AS closed_quantity,
           round(sum(closed * sale_price), 2)::DECIMAL(28,2) AS proceeds, round(sum(closed * buy_price), 2)::DECIMAL(28,2) AS cost
    FROM matched GROUP BY ALL
)
SELECT *, proceeds - cost AS realized_gain FROM valued

-- Daily settled notional of on-time deliveries; a delivery is late when its trade date is more than
-- seven days before the greatest trade date among deliveries loaded strictly earlier.
WITH deliveries AS (
    SELECT DISTINCT * FROM raw_trades
), marked AS (
    SELECT d.*,
           max(trade_date) OVER (ORDER BY loaded_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen_max
    FROM deliveries d
), classified AS (
    SELECT *, coalesce(seen_max - trade_date > 7, FALSE) AS late FROM marked
)
SELECT trade_date,
       count(*) FILTER (WHERE NOT late) AS num_trades,
       sum(notional_amount) FILTER (WHERE NOT late) AS notional,
       count(*) FILTER (WHERE late) AS late_dropped
FROM classified WHERE status = 'settled'
GROUP BY trade_date

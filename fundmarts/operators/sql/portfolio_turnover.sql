-- Monthly settled gross notional per portfolio against its month-end market value.
WITH traded AS (
    SELECT portfolio_id, make_date(year(trade_date), month(trade_date), 1) AS month, count(*) AS num_trades,
           sum(abs(notional_amount)) AS gross_notional
    FROM stg_trades WHERE portfolio_id IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY 1, 2
), month_end AS (
    SELECT portfolio_id, make_date(year(position_date), month(position_date), 1) AS month,
           sum(total_market_value) AS month_end_market_value
    FROM fact_portfolio_summary WHERE position_date = last_day(position_date)
    GROUP BY 1, 2
)
SELECT t.*, m.month_end_market_value,
       CASE WHEN m.month_end_market_value > 0
            THEN CAST(t.gross_notional AS DOUBLE) / CAST(m.month_end_market_value AS DOUBLE) END AS turnover
FROM traded t LEFT JOIN month_end m ON m.portfolio_id = t.portfolio_id AND m.month = t.month

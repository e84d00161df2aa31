-- Ten largest positions by absolute market value per portfolio and date, with cumulative weight.
WITH ranked AS (
    SELECT portfolio_id, position_date, instrument_id, market_value, weight_in_portfolio,
           row_number() OVER (PARTITION BY portfolio_id, position_date
                              ORDER BY abs(market_value) DESC NULLS LAST, instrument_id, position_id) AS position_rank
    FROM int_daily_positions
)
SELECT a.portfolio_id, a.position_date, CAST(a.position_rank AS INTEGER) AS position_rank, a.instrument_id,
       a.market_value, a.weight_in_portfolio,
       (SELECT sum(b.weight_in_portfolio) FROM ranked b
         WHERE b.portfolio_id = a.portfolio_id AND b.position_date = a.position_date
           AND b.position_rank <= a.position_rank) AS cumulative_weight
FROM ranked a WHERE a.position_rank <= 10

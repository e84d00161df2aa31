-- Debt holdings per portfolio and date bucketed by remaining years to maturity.
WITH debt AS (
    SELECT d.portfolio_id, d.position_date, d.market_value, i.maturity_date,
           CAST(i.maturity_date - d.position_date AS DOUBLE) / 365.25::DOUBLE AS years
    FROM int_daily_positions d JOIN stg_instruments i ON i.instrument_id = d.instrument_id
    WHERE d.liquidity_class = 'semi_liquid' OR d.instrument_type = 'real_estate_debt'
)
SELECT portfolio_id, position_date,
       CASE WHEN maturity_date IS NULL THEN 'no_maturity' WHEN years <= 0 THEN 'matured' WHEN years <= 1 THEN '0-1y'
            WHEN years <= 3 THEN '1-3y' WHEN years <= 5 THEN '3-5y' WHEN years <= 10 THEN '5-10y' ELSE '10y+' END AS bucket,
       sum(market_value) AS market_value, count(*) AS num_positions
FROM debt GROUP BY 1, 2, 3

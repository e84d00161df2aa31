-- Each portfolio's summary on its own latest snapshot date, largest first.
SELECT s.portfolio_id, s.portfolio_name, s.strategy, s.manager_name, s.position_date AS reporting_date,
       s.num_positions, s.total_market_value, s.total_cost_basis, s.total_unrealized_pnl, s.portfolio_return_pct,
       s.largest_position_mv, s.smallest_position_mv,
       CASE WHEN month(s.position_date) BETWEEN 7 AND 9 THEN 'Q1'
            WHEN month(s.position_date) BETWEEN 10 AND 12 THEN 'Q2'
            WHEN month(s.position_date) BETWEEN 1 AND 3 THEN 'Q3'
            ELSE 'Q4' END AS fiscal_quarter,
       CAST(CASE WHEN month(s.position_date) >= 7 THEN year(s.position_date) + 1 ELSE year(s.position_date) END AS INTEGER) AS fiscal_year
FROM fact_portfolio_summary s
WHERE s.position_date = (SELECT max(x.position_date) FROM fact_portfolio_summary x WHERE x.portfolio_id = s.portfolio_id)
ORDER BY s.total_market_value DESC NULLS FIRST

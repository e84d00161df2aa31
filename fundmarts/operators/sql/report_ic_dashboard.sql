-- Each fund's latest performance row beside each of its portfolios' latest holdings summary.
WITH fund_side AS (
    SELECT * FROM (
        SELECT p.*, row_number() OVER (PARTITION BY p.fund_id ORDER BY p.valuation_date DESC NULLS FIRST,
                                       p.fund_nav DESC NULLS FIRST, p.fund_name DESC NULLS FIRST) AS k
        FROM fact_fund_performance p
    ) WHERE k = 1
), portfolio_side AS (
    SELECT * FROM (
        SELECT s.*, row_number() OVER (PARTITION BY s.portfolio_id ORDER BY s.position_date DESC NULLS FIRST,
                                       s.total_market_value DESC NULLS FIRST, s.portfolio_name DESC NULLS FIRST,
                                       s.fund_id DESC NULLS FIRST) AS k
        FROM fact_portfolio_summary s
    ) WHERE k = 1
)
SELECT f.fund_id, f.fund_name, f.fund_type, t.vintage_year, f.committed_capital,
       f.valuation_date AS latest_valuation_date, f.fund_nav, f.fund_gav, f.fund_nav_return AS latest_nav_return,
       f.tvpi_gross, f.fund_approx_irr, f.fund_tvpi, f.fund_dpi, f.num_portfolios, f.fund_total_invested,
       f.fund_total_distributed, t.management_fee_rate, t.carry_rate, t.hurdle_rate, s.portfolio_id,
       s.portfolio_name, s.strategy, s.total_market_value AS portfolio_mv,
       s.total_unrealized_pnl AS portfolio_unrealized_pnl, s.portfolio_return_pct,
       s.num_positions AS portfolio_num_positions,
       CASE WHEN month(s.position_date) BETWEEN 7 AND 9 THEN 'Q1'
            WHEN month(s.position_date) BETWEEN 10 AND 12 THEN 'Q2'
            WHEN month(s.position_date) BETWEEN 1 AND 3 THEN 'Q3'
            WHEN month(s.position_date) BETWEEN 4 AND 6 THEN 'Q4' END AS reporting_fiscal_quarter
FROM fund_side f
JOIN stg_fund_structures t ON t.fund_id = f.fund_id
JOIN portfolio_side s ON s.fund_id = f.fund_id
ORDER BY f.fund_nav DESC NULLS FIRST, s.total_market_value DESC NULLS FIRST

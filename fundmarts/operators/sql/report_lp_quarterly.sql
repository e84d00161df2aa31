-- Quarterly investor report per fund and active portfolio.
WITH quarters AS (
    SELECT fund_id, portfolio_id,
           make_date(year(cashflow_date), 3 * ((month(cashflow_date) - 1) // 3) + 1, 1) AS quarter_start,
           sum(CASE WHEN cashflow_type = 'capital_call' THEN amount ELSE 0 END) AS quarter_calls,
           sum(CASE WHEN cashflow_type = 'distribution' THEN amount ELSE 0 END) AS quarter_distributions,
           sum(CASE WHEN cashflow_type = 'management_fee' THEN amount ELSE 0 END) AS quarter_fees,
           sum(amount) AS quarter_net
    FROM stg_cashflows
    GROUP BY 1, 2, 3
), quarter_end AS (
    SELECT * FROM (
        SELECT v.*, make_date(year(v.valuation_date), 3 * ((month(v.valuation_date) - 1) // 3) + 1, 1) AS q,
               row_number() OVER (PARTITION BY v.portfolio_id, year(v.valuation_date), quarter(v.valuation_date)
                                  ORDER BY v.valuation_date DESC, v.valuation_id DESC) AS k
        FROM stg_valuations v WHERE v.valuation_date IS NOT NULL
    ) WHERE k = 1
)
SELECT f.fund_id, f.fund_name, f.fund_type, f.vintage_year, f.committed_capital, f.management_fee_rate,
       f.carry_rate, f.hurdle_rate, f.gp_commitment_pct, p.portfolio_id, p.portfolio_name, p.strategy,
       q.quarter_start,
       CASE WHEN month(q.quarter_start) = 7 THEN 'Q1' WHEN month(q.quarter_start) = 10 THEN 'Q2'
            WHEN month(q.quarter_start) = 1 THEN 'Q3' WHEN month(q.quarter_start) = 4 THEN 'Q4' END AS fiscal_quarter,
       CAST(year(q.quarter_start) AS INTEGER) AS cashflow_year,
       q.quarter_calls, q.quarter_distributions, q.quarter_fees, q.quarter_net,
       e.net_asset_value AS quarter_end_nav, e.gross_asset_value AS quarter_end_gav, e.unrealized_pnl,
       e.realized_pnl, e.valuation_method, r.approx_irr, r.tvpi, r.dpi, r.rvpi,
       CASE WHEN f.committed_capital > 0
            THEN CAST(q.quarter_calls AS DOUBLE) / CAST(f.committed_capital AS DOUBLE) ELSE 0.0 END AS quarterly_drawdown_rate,
       CASE WHEN f.committed_capital > 0
            THEN CAST(e.net_asset_value AS DOUBLE) / CAST(f.committed_capital AS DOUBLE) END AS nav_to_commitment_ratio
FROM quarters q
JOIN stg_fund_structures f ON f.fund_id = q.fund_id
JOIN stg_portfolios p ON p.portfolio_id = q.portfolio_id
LEFT JOIN quarter_end e ON e.portfolio_id = q.portfolio_id AND e.q = q.quarter_start
LEFT JOIN int_irr_calculations r ON r.fund_id = q.fund_id AND r.portfolio_id = q.portfolio_id
ORDER BY f.fund_id, p.portfolio_id, q.quarter_start

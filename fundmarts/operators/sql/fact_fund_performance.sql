-- Fund NAV per valuation date with same-day cashflow totals and lifetime averaged multiples.
WITH period AS (
    SELECT fund_id, cashflow_date,
           sum(CASE WHEN cashflow_type = 'capital_call' THEN amount ELSE 0 END) AS calls,
           sum(CASE WHEN cashflow_type = 'distribution' THEN amount ELSE 0 END) AS dists,
           sum(CASE WHEN cashflow_type = 'management_fee' THEN amount ELSE 0 END) AS fees,
           sum(amount) AS net
    FROM stg_cashflows GROUP BY fund_id, cashflow_date
), lifetime AS (
    SELECT fund_id, sum(total_invested) AS invested, sum(total_distributed) AS distributed,
           avg(approx_irr) AS irr, avg(tvpi) AS tvpi, avg(dpi) AS dpi
    FROM int_irr_calculations GROUP BY fund_id
)
SELECT n.fund_id, n.fund_name, n.fund_type, n.committed_capital, n.valuation_date, n.fund_nav, n.fund_gav,
       n.fund_total_liabilities, n.fund_unrealized_pnl, n.fund_realized_pnl, n.fund_nav_return, n.tvpi_gross,
       n.num_portfolios,
       coalesce(c.calls, 0) AS period_calls, coalesce(c.dists, 0) AS period_distributions,
       coalesce(c.fees, 0) AS period_fees, coalesce(c.net, 0) AS period_net_cashflow,
       l.invested AS fund_total_invested, l.distributed AS fund_total_distributed,
       l.irr AS fund_approx_irr, l.tvpi AS fund_tvpi, l.dpi AS fund_dpi
FROM int_fund_nav n
LEFT JOIN period c ON c.fund_id = n.fund_id AND c.cashflow_date = n.valuation_date
LEFT JOIN lifetime l ON l.fund_id = n.fund_id

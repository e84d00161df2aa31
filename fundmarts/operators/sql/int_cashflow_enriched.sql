-- Cashflows with fund terms; latest version per id; running called, distributed and net sums.
WITH joined AS (
    SELECT c.cashflow_id, c.fund_id, f.fund_name, f.fund_type, c.portfolio_id, p.portfolio_name, p.strategy,
           p.manager_name, c.cashflow_date, c.cashflow_type, c.amount, c.currency, c.description, c.investor_id,
           c.cashflow_fiscal_quarter, c.cashflow_year, f.committed_capital, f.management_fee_rate, f.carry_rate,
           f.hurdle_rate
    FROM stg_cashflows c
    JOIN stg_portfolios p ON p.portfolio_id = c.portfolio_id
    JOIN stg_fund_structures f ON f.fund_id = c.fund_id
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY cashflow_id
        ORDER BY cashflow_date DESC NULLS LAST, fund_id DESC NULLS LAST, fund_name DESC NULLS LAST,
                 fund_type DESC NULLS LAST, portfolio_id DESC NULLS LAST, portfolio_name DESC NULLS LAST,
                 strategy DESC NULLS LAST, manager_name DESC NULLS LAST, cashflow_type DESC NULLS LAST,
                 amount DESC NULLS LAST, currency DESC NULLS LAST, description DESC NULLS LAST,
                 investor_id DESC NULLS LAST, cashflow_fiscal_quarter DESC NULLS LAST, cashflow_year DESC NULLS LAST,
                 committed_capital DESC NULLS LAST, management_fee_rate DESC NULLS LAST, carry_rate DESC NULLS LAST,
                 hurdle_rate DESC NULLS LAST) AS pick
    FROM joined
), running AS (
    SELECT * EXCLUDE (pick),
        sum(CASE WHEN cashflow_type = 'capital_call' THEN amount ELSE 0 END) OVER w AS cumulative_called,
        sum(CASE WHEN cashflow_type = 'distribution' THEN amount ELSE 0 END) OVER w AS cumulative_distributed,
        sum(amount) OVER w AS cumulative_net_cashflow
    FROM ranked
    WHERE pick = 1
    WINDOW w AS (PARTITION BY fund_id, portfolio_id ORDER BY cashflow_date ASC NULLS LAST, cashflow_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT *, CASE WHEN committed_capital > 0
               THEN CAST(cumulative_called AS DOUBLE) / CAST(committed_capital AS DOUBLE) ELSE 0.0 END AS pct_called
FROM running

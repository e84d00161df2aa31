-- Quarterly NAV roll-forward per fund: opening, calls, distributions, fees, value change, closing.
WITH flows AS (
    SELECT fund_id,
           last_day(make_date(year(cashflow_date), 3 * ((month(cashflow_date) - 1) // 3) + 3, 1)) AS quarter_end,
           sum(amount) FILTER (WHERE cashflow_type = 'capital_call') AS calls,
           sum(amount) FILTER (WHERE cashflow_type = 'distribution') AS distributions,
           sum(amount) FILTER (WHERE cashflow_type = 'management_fee') AS fees
    FROM stg_cashflows WHERE cashflow_date IS NOT NULL
    GROUP BY 1, 2
), nav AS (
    SELECT fund_id, as_of_date AS quarter_end,
           lag(fund_nav) OVER (PARTITION BY fund_id ORDER BY as_of_date) AS opening_nav,
           fund_nav AS closing_nav
    FROM asof_fund_nav
)
SELECT n.fund_id, n.quarter_end, n.opening_nav,
       coalesce(f.calls, 0) AS calls, coalesce(f.distributions, 0) AS distributions, coalesce(f.fees, 0) AS fees,
       n.closing_nav - n.opening_nav - coalesce(f.calls, 0) + coalesce(f.distributions, 0) - coalesce(f.fees, 0) AS value_change,
       n.closing_nav
FROM nav n LEFT JOIN flows f ON f.fund_id = n.fund_id AND f.quarter_end = n.quarter_end

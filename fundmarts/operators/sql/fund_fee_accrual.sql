-- Annual fee rate on the commitment, a quarter at a time, against the management fees charged.
WITH dated AS (
    SELECT fund_id, date_trunc('quarter', cashflow_date)::DATE AS q, cashflow_type, abs(amount) AS size
    FROM merge_cashflow_updates WHERE cashflow_date IS NOT NULL
), quarters AS (
    SELECT fund_id, unnest(generate_series(min(q), max(q), INTERVAL 3 MONTH))::DATE AS quarter_start FROM dated GROUP BY fund_id
), fees AS (
    SELECT f.fund_id, q.quarter_start,
           round(f.committed_capital * f.management_fee_rate * 0.25, 2) AS accrued_fee,
           coalesce((SELECT sum(d.size) FROM dated d WHERE d.fund_id = q.fund_id AND d.q = q.quarter_start
                     AND d.cashflow_type = 'management_fee'), 0) AS charged_fee
    FROM stg_fund_structures f JOIN quarters q ON q.fund_id = f.fund_id
)
SELECT *, charged_fee - accrued_fee AS difference FROM fees

-- Called and distributed capital per fund against its commitment.
WITH sums AS (
    SELECT f.fund_id, f.fund_status, f.committed_capital,
           coalesce((SELECT sum(c.amount) FROM stg_cashflows c WHERE c.fund_id = f.fund_id AND c.cashflow_type = 'capital_call'), 0) AS called,
           coalesce((SELECT sum(c.amount) FROM stg_cashflows c WHERE c.fund_id = f.fund_id AND c.cashflow_type = 'distribution'), 0) AS distributed,
           coalesce((SELECT sum(c.amount) FROM stg_cashflows c WHERE c.fund_id = f.fund_id AND c.cashflow_type = 'management_fee'), 0) AS fees
    FROM stg_fund_structures f
)
SELECT *,
       CASE WHEN committed_capital > 0 THEN CAST(called AS DOUBLE) / CAST(committed_capital AS DOUBLE) END AS utilization,
       CASE WHEN called > 0 THEN CAST(distributed AS DOUBLE) / CAST(called AS DOUBLE) END AS dpi,
       committed_capital - called AS uncalled
FROM sums

-- Called, distributed and net amounts per fund and portfolio over each cashflow's latest delivery.
WITH latest AS (
    SELECT DISTINCT c.* FROM raw_cashflows c
    WHERE c.loaded_at = (SELECT max(x.loaded_at) FROM raw_cashflows x WHERE x.cashflow_id = c.cashflow_id)
)
SELECT fund_id, portfolio_id,
       coalesce(sum(amount) FILTER (WHERE cashflow_type = 'capital_call'), 0) AS called,
       coalesce(sum(amount) FILTER (WHERE cashflow_type = 'distribution'), 0) AS distributed,
       coalesce(sum(amount), 0) AS net_amount,
       count(*) AS num_cashflows, max(cashflow_date) AS last_cashflow_date
FROM latest GROUP BY fund_id, portfolio_id

-- Capital account per investor and fund.
SELECT investor_id, fund_id,
       coalesce(sum(amount) FILTER (WHERE cashflow_type = 'capital_call'), 0) AS called,
       coalesce(sum(amount) FILTER (WHERE cashflow_type = 'distribution'), 0) AS distributed,
       coalesce(sum(amount) FILTER (WHERE cashflow_type = 'management_fee'), 0) AS fees,
       coalesce(sum(amount), 0) AS net_amount,
       count(*) AS num_cashflows, min(cashflow_date) AS first_date, max(cashflow_date) AS last_date,
       CASE WHEN coalesce(sum(amount) FILTER (WHERE cashflow_type = 'capital_call'), 0) > 0
            THEN CAST(coalesce(sum(amount) FILTER (WHERE cashflow_type = 'distribution'), 0) AS DOUBLE)
                 / CAST(sum(amount) FILTER (WHERE cashflow_type = 'capital_call') AS DOUBLE) END AS dpi
FROM stg_cashflows GROUP BY investor_id, fund_id

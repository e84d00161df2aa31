-- Fund terms, all statuses.
SELECT DISTINCT
    fund_id, fund_name, fund_type, vintage_year, committed_capital, management_fee_rate, carry_rate, hurdle_rate,
    gp_commitment_pct, fund_currency, fund_status
FROM raw_fund_structures

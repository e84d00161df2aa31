-- Each investor's share of a fund's value and flows per quarter, from all flows up to each date.
WITH flows AS (
    SELECT fund_id, investor_id, cashflow_date, cashflow_type, coalesce(abs(amount), 0) AS size
    FROM merge_cashflow_updates WHERE fund_id IS NOT NULL AND cashflow_date IS NOT NULL
), ends AS (
    SELECT fund_id, as_of_date, fund_nav, lag(as_of_date) OVER (PARTITION BY fund_id ORDER BY as_of_date) AS prev_date FROM asof_fund_nav
), accounts AS (
    SELECT f.investor_id, e.fund_id, e.as_of_date, any_value(e.fund_nav) AS fund_nav, any_value(e.prev_date) AS prev_date,
           coalesce(sum(size) FILTER (cashflow_type = 'capital_call' AND (prev_date IS NULL OR cashflow_date > prev_date)), 0) AS called,
           coalesce(sum(size) FILTER (cashflow_type = 'distribution' AND (prev_date IS NULL OR cashflow_date > prev_date)), 0) AS distributed,
           coalesce(sum(size) FILTER (cashflow_type = 'management_fee' AND (prev_date IS NULL OR cashflow_date > prev_date)), 0) AS fees,
           coalesce(sum(size) FILTER (cashflow_type = 'capital_call'), 0) AS invested
    FROM ends e JOIN flows f ON f.fund_id = e.fund_id AND f.cashflow_date <= e.as_of_date
    GROUP BY f.investor_id, e.fund_id, e.as_of_date
), owned AS (
    SELECT *, invested::DOUBLE / nullif(sum(invested) OVER (PARTITION BY fund_id, as_of_date), 0)::DOUBLE AS ownership FROM accounts
), closed AS (
    SELECT *, fund_nav::DOUBLE * ownership AS closing_nav FROM owned
), opened AS (
    SELECT c.*, CASE WHEN p.fund_id IS NULL THEN 0 ELSE p.closing_nav END AS opening_nav
    FROM closed c LEFT JOIN closed p
      ON p.fund_id = c.fund_id AND p.investor_id IS NOT DISTINCT FROM c.investor_id AND p.as_of_date = c.prev_date
)
SELECT investor_id, fund_id, as_of_date, opening_nav, called, distributed, fees,
       closing_nav - opening_nav - called::DOUBLE + distributed::DOUBLE AS value_change, closing_nav, ownership
FROM opened

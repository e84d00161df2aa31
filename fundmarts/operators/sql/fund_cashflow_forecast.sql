-- Mean calls and distributions per quarter, and the mean in which a quarter's weight halves every 8 quarters.
WITH flows AS (
    SELECT fund_id, datediff('quarter', cashflow_date, DATE '2024-12-31') AS age,
           CASE WHEN cashflow_type = 'capital_call' THEN abs(amount)::DOUBLE ELSE 0 END AS called,
           CASE WHEN cashflow_type = 'distribution' THEN abs(amount)::DOUBLE ELSE 0 END AS paid
    FROM merge_cashflow_updates WHERE fund_id IS NOT NULL AND cashflow_date <= DATE '2024-12-31'
), quarters AS (
    SELECT fund_id, unnest(range(max(age) + 1)) AS age FROM flows GROUP BY fund_id
), summed AS (
    SELECT q.fund_id, q.age, pow(0.5, q.age / 8) AS weight, coalesce(sum(f.called), 0) AS called, coalesce(sum(f.paid), 0) AS paid
    FROM quarters q LEFT JOIN flows f ON f.fund_id = q.fund_id AND f.age = q.age GROUP BY q.fund_id, q.age
)
SELECT fund_id, unnest([DATE '2025-01-01', DATE '2025-04-01', DATE '2025-07-01', DATE '2025-10-01']) AS quarter_start,
       avg(called) AS call_pace, avg(paid) AS distribution_pace,
       sum(weight * called) / sum(weight) AS expected_calls, sum(weight * paid) / sum(weight) AS expected_distributions
FROM summed GROUP BY fund_id

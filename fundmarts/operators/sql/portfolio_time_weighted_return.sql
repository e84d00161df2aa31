-- Modified Dietz return per valuation period, chained per portfolio.
WITH flows AS (
    SELECT portfolio_id, cashflow_date,
           CASE cashflow_type WHEN 'capital_call' THEN abs(amount) WHEN 'distribution' THEN -abs(amount) END AS flow
    FROM merge_cashflow_updates
), periods AS (
    SELECT portfolio_id, valuation_date - days_between_valuations::INT AS start_date, valuation_date,
           net_asset_value, prev_nav, days_between_valuations AS days
    FROM int_valuation_enriched WHERE days_between_valuations IS NOT NULL
), summed AS (
    SELECT p.portfolio_id, p.start_date, p.valuation_date, p.net_asset_value, p.prev_nav,
           coalesce(sum(f.flow), 0) AS net_flow,
           p.prev_nav + coalesce(sum(f.flow::DOUBLE * (p.valuation_date - f.cashflow_date) / p.days), 0) AS capital
    FROM periods p LEFT JOIN flows f
      ON f.portfolio_id = p.portfolio_id AND f.cashflow_date > p.start_date AND f.cashflow_date <= p.valuation_date
    GROUP BY p.portfolio_id, p.start_date, p.valuation_date, p.net_asset_value, p.prev_nav, p.days
), returns AS (
    SELECT *, CASE WHEN capital > 0 THEN (net_asset_value - prev_nav - net_flow)::DOUBLE / capital END AS period_return FROM summed
)
SELECT r.portfolio_id, r.start_date, r.valuation_date, r.net_flow, r.period_return,
       (SELECT product(1 + x.period_return) - 1 FROM returns x
        WHERE x.portfolio_id = r.portfolio_id AND x.valuation_date <= r.valuation_date) AS linked_return
FROM returns r

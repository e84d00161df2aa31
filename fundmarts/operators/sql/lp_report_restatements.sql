-- Quarterly figures from what was loaded by 15 August 2024 against the same figures from all rows.
WITH versions AS (
    SELECT * FROM (VALUES ('sent', TIMESTAMPTZ '2024-08-15 00:00:00+00'), ('current', TIMESTAMPTZ '9999-01-01 00:00:00+00')) v(version, upto)
), flows AS (
    SELECT DISTINCT v.version, c.* EXCLUDE (loaded_at) FROM raw_cashflows c JOIN versions v ON c.loaded_at <= v.upto
), quarters AS (
    SELECT version, fund_id, portfolio_id, date_trunc('quarter', cashflow_date)::DATE AS quarter_start,
           coalesce(sum(amount) FILTER (cashflow_type = 'capital_call'), 0) AS quarter_calls,
           coalesce(sum(amount) FILTER (cashflow_type = 'distribution'), 0) AS quarter_distributions,
           coalesce(sum(amount) FILTER (cashflow_type = 'management_fee'), 0) AS quarter_fees,
           sum(amount) AS quarter_net
    FROM flows GROUP BY ALL
), navs AS (
    SELECT v.version, r.portfolio_id, date_trunc('quarter', r.valuation_date)::DATE AS quarter_start,
           first(r.net_asset_value ORDER BY r.valuation_date DESC, r.valuation_id DESC) AS quarter_end_nav
    FROM raw_valuations r JOIN versions v ON r.loaded_at <= v.upto GROUP BY ALL
), report AS (
    SELECT q.*, n.quarter_end_nav FROM quarters q
    JOIN stg_fund_structures f ON f.fund_id = q.fund_id
    JOIN stg_portfolios p ON p.portfolio_id = q.portfolio_id
    LEFT JOIN navs n ON n.version = q.version AND n.portfolio_id = q.portfolio_id AND n.quarter_start = q.quarter_start
    WHERE q.quarter_start + INTERVAL 3 MONTH <= DATE '2024-08-15'
), figures AS (
    UNPIVOT (SELECT version, fund_id, portfolio_id, quarter_start, quarter_calls::DECIMAL(28,2) AS quarter_calls,
                    quarter_distributions::DECIMAL(28,2) AS quarter_distributions, quarter_fees::DECIMAL(28,2) AS quarter_fees,
                    quarter_net::DECIMAL(28,2) AS quarter_net, quarter_end_nav::DECIMAL(28,2) AS quarter_end_nav FROM report)
    ON quarter_calls, quarter_distributions, quarter_fees, quarter_net, quarter_end_nav INTO NAME figure VALUE amount
), pairs AS (
    SELECT fund_id, portfolio_id, quarter_start, figure,
           max(amount) FILTER (version = 'sent') AS sent_value, max(amount) FILTER (version = 'current') AS current_value
    FROM figures GROUP BY ALL
)
SELECT *, current_value - sent_value AS change FROM pairs WHERE sent_value IS DISTINCT FROM current_value

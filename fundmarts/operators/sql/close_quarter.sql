-- Each fund's third-quarter 2024 figures in the first of three runs that has all its NAVs, or else in the last run.
WITH runs AS (
    SELECT * FROM (VALUES (TIMESTAMPTZ '2024-10-15 00:00:00+00'), (TIMESTAMPTZ '2024-11-15 00:00:00+00'), (TIMESTAMPTZ '2025-01-15 00:00:00+00')) r(run)
), flows AS (
    SELECT DISTINCT run, c.* EXCLUDE (loaded_at) FROM raw_cashflows c JOIN runs ON c.loaded_at <= run
    WHERE date_trunc('quarter', cashflow_date) = DATE '2024-07-01'
), quarters AS (
    SELECT run, fund_id, portfolio_id, sum(CASE WHEN cashflow_type = 'capital_call' THEN amount ELSE 0 END) AS calls,
           sum(CASE WHEN cashflow_type = 'distribution' THEN amount ELSE 0 END) AS distributions
    FROM flows GROUP BY ALL
), navs AS (
    SELECT run, portfolio_id, arg_max(struct_pack(nav := net_asset_value), (valuation_date, valuation_id)).nav AS nav
    FROM raw_valuations v JOIN runs ON v.loaded_at <= run
    WHERE date_trunc('quarter', valuation_date) = DATE '2024-07-01' GROUP BY ALL
), funds AS (
    SELECT run, q.fund_id, count(*) AS report_rows, count(*) FILTER (nav IS NULL) AS missing_navs, sum(calls) AS quarter_calls,
           sum(distributions) AS quarter_distributions, sum(nav) AS quarter_end_nav
    FROM quarters q JOIN stg_fund_structures USING (fund_id) JOIN stg_portfolios p USING (portfolio_id) LEFT JOIN navs USING (run, portfolio_id)
    GROUP BY ALL
), chosen AS (
    SELECT *, coalesce(min(run) FILTER (missing_navs = 0) OVER (PARTITION BY fund_id), max(run) OVER ()) AS described,
           max(run) OVER (PARTITION BY fund_id) = (SELECT max(run) FROM runs) AS in_last
    FROM funds
)
SELECT fund_id, CASE WHEN missing_navs = 0 THEN run END AS closed_at, report_rows, missing_navs, quarter_calls::DECIMAL(38,2) AS quarter_calls,
       quarter_distributions::DECIMAL(38,2) AS quarter_distributions, quarter_end_nav::DECIMAL(28,2) AS quarter_end_nav
FROM chosen WHERE run = described AND in_last

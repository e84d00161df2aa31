-- Fund NAV per valuation date over the portfolios valued that day, change since the previous date, gross TVPI.
WITH nav AS (
    SELECT f.fund_id, f.fund_name, f.fund_type, f.committed_capital, f.management_fee_rate, v.valuation_date,
           sum(v.net_asset_value) AS fund_nav, sum(v.gross_asset_value) AS fund_gav,
           sum(v.total_liabilities) AS fund_total_liabilities, sum(v.unrealized_pnl) AS fund_unrealized_pnl,
           sum(v.realized_pnl) AS fund_realized_pnl, count(DISTINCT v.portfolio_id) AS num_portfolios
    FROM stg_valuations v
    JOIN stg_portfolios p ON p.portfolio_id = v.portfolio_id
    JOIN stg_fund_structures f ON f.fund_id = p.fund_id
    GROUP BY f.fund_id, f.fund_name, f.fund_type, f.committed_capital, f.management_fee_rate, v.valuation_date
), prev AS (
    SELECT *, lag(fund_nav) OVER (PARTITION BY fund_id ORDER BY valuation_date ASC NULLS LAST) AS prev_fund_nav
    FROM nav
)
SELECT *,
       CASE WHEN prev_fund_nav <> 0
            THEN CAST(fund_nav - prev_fund_nav AS DOUBLE) / CAST(prev_fund_nav AS DOUBLE) END AS fund_nav_return,
       CAST(fund_nav AS DOUBLE) / CAST(nullif(committed_capital, 0) AS DOUBLE) AS tvpi_gross
FROM prev

-- One valuation per portfolio and date (greatest id) with change since the previous valuation.
WITH ranked AS (
    SELECT v.valuation_id, v.portfolio_id, v.valuation_date, v.gross_asset_value, v.net_asset_value,
           v.total_liabilities, v.unrealized_pnl, v.realized_pnl, v.valuation_method, v.valuation_fiscal_quarter,
           p.portfolio_name, p.strategy, p.fund_id, p.manager_name,
           CAST(row_number() OVER (
               PARTITION BY v.portfolio_id, v.valuation_date
               ORDER BY v.valuation_id DESC NULLS LAST, v.gross_asset_value DESC NULLS LAST,
                        v.net_asset_value DESC NULLS LAST, v.total_liabilities DESC NULLS LAST,
                        v.unrealized_pnl DESC NULLS LAST, v.realized_pnl DESC NULLS LAST,
                        v.valuation_method DESC NULLS LAST, v.valuation_fiscal_quarter DESC NULLS LAST,
                        p.portfolio_name DESC NULLS LAST, p.strategy DESC NULLS LAST, p.fund_id DESC NULLS LAST,
                        p.manager_name DESC NULLS LAST) AS INTEGER) AS rn
    FROM stg_valuations v JOIN stg_portfolios p ON p.portfolio_id = v.portfolio_id
)
SELECT *,
       lag(net_asset_value) OVER w AS prev_nav,
       CASE WHEN lag(net_asset_value) OVER w <> 0
            THEN CAST(net_asset_value - lag(net_asset_value) OVER w AS DOUBLE)
                 / CAST(lag(net_asset_value) OVER w AS DOUBLE) END AS nav_return_pct,
       CAST(valuation_date - lag(valuation_date) OVER w AS INTEGER) AS days_between_valuations
FROM ranked
WHERE rn = 1
WINDOW w AS (PARTITION BY portfolio_id ORDER BY valuation_date ASC NULLS LAST)

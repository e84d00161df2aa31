-- Enriched cashflows with same-day valuations, carry above a flat hurdle, fee, DPI and TVPI.
SELECT c.cashflow_id, c.fund_id, c.fund_name, c.fund_type, c.portfolio_id, c.portfolio_name, c.cashflow_date,
       c.cashflow_type, c.amount, c.investor_id, c.committed_capital, c.management_fee_rate, c.carry_rate,
       c.hurdle_rate, c.cumulative_called, c.cumulative_distributed, c.cumulative_net_cashflow, c.pct_called,
       c.cashflow_fiscal_quarter AS fiscal_quarter,
       c.cashflow_year AS calendar_year,
       v.net_asset_value, v.gross_asset_value, v.unrealized_pnl AS nav_unrealized_pnl,
       v.realized_pnl AS nav_realized_pnl,
       CAST(CASE WHEN CAST(c.cumulative_distributed AS DECIMAL(38, 6))
                      > CAST(c.cumulative_called AS DECIMAL(38, 6)) * (1 + CAST(c.hurdle_rate AS DECIMAL(38, 6)))
                 THEN (CAST(c.cumulative_distributed AS DECIMAL(38, 10))
                       - CAST(c.cumulative_called AS DECIMAL(38, 10))
                       - CAST(c.cumulative_called AS DECIMAL(38, 10)) * CAST(c.hurdle_rate AS DECIMAL(38, 4)))
                      * CAST(c.carry_rate AS DECIMAL(38, 4))
                 ELSE 0 END AS DECIMAL(38, 6)) AS estimated_carry,
       CAST(c.cumulative_called * c.management_fee_rate AS DECIMAL(38, 6)) AS annual_mgmt_fee,
       CASE WHEN c.cumulative_called > 0
            THEN CAST(c.cumulative_distributed AS DOUBLE) / CAST(c.cumulative_called AS DOUBLE) ELSE 0.0 END AS dpi,
       CASE WHEN c.cumulative_called > 0
            THEN CAST(c.cumulative_distributed + v.net_asset_value AS DOUBLE) / CAST(c.cumulative_called AS DOUBLE) END AS tvpi
FROM int_cashflow_enriched c
LEFT JOIN stg_valuations v ON v.portfolio_id = c.portfolio_id AND v.valuation_date = c.cashflow_date

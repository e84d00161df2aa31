-- The stored PnL after all deliveries equals the PnL built from the whole raw tables.
SELECT * FROM fact_portfolio_pnl

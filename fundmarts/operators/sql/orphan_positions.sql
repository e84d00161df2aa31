-- Staged positions whose portfolio is not an active staged portfolio.
SELECT s.* FROM stg_positions s
WHERE s.portfolio_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_portfolios p WHERE p.portfolio_id = s.portfolio_id)

-- Valuation periods more than three standard deviations from the portfolio's mean NAV return.
WITH stats AS (
    SELECT portfolio_id, count(*) AS n, avg(nav_return_pct) AS mu, stddev_samp(nav_return_pct) AS sd
    FROM int_valuation_enriched WHERE nav_return_pct IS NOT NULL GROUP BY portfolio_id
)
SELECT v.portfolio_id, v.valuation_date, v.valuation_id, v.nav_return_pct, (v.nav_return_pct - s.mu) / s.sd AS z_score
FROM int_valuation_enriched v JOIN stats s ON s.portfolio_id = v.portfolio_id
WHERE v.nav_return_pct IS NOT NULL AND s.n >= 4 AND s.sd > 0 AND abs((v.nav_return_pct - s.mu) / s.sd) > 3

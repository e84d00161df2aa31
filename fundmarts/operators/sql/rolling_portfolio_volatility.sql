-- Rolling four-valuation compounded NAV return and sample volatility.
SELECT portfolio_id, valuation_date, nav_return_pct,
       CASE WHEN count(nav_return_pct) OVER w > 0 AND count(CASE WHEN nav_return_pct <= -1 THEN 1 END) OVER w = 0
            THEN product(1 + nav_return_pct) OVER w - 1 END AS rolling_4_return,
       stddev_samp(nav_return_pct) OVER w AS rolling_4_volatility
FROM int_valuation_enriched
WINDOW w AS (PARTITION BY portfolio_id ORDER BY valuation_date ASC NULLS LAST ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)

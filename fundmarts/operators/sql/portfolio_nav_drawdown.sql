-- Largest peak-to-trough NAV decline per portfolio.
WITH s AS (
    SELECT portfolio_id, valuation_date, net_asset_value AS nav
    FROM int_valuation_enriched WHERE valuation_date IS NOT NULL AND net_asset_value IS NOT NULL
), p AS (
    SELECT *, max(nav) OVER (PARTITION BY portfolio_id ORDER BY valuation_date ROWS UNBOUNDED PRECEDING) AS peak FROM s
), d AS (
    SELECT *, CASE WHEN peak > 0 THEN CAST(nav AS DOUBLE) / CAST(peak AS DOUBLE) - 1 END AS dd FROM p
), worst AS (
    SELECT portfolio_id, min(dd) AS max_drawdown FROM d WHERE dd IS NOT NULL GROUP BY portfolio_id
), trough AS (
    SELECT d.portfolio_id, w.max_drawdown, min(d.valuation_date) AS trough_date
    FROM d JOIN worst w ON w.portfolio_id = d.portfolio_id AND d.dd = w.max_drawdown
    GROUP BY d.portfolio_id, w.max_drawdown
), trough_row AS (
    SELECT t.*, d.nav AS trough_nav, d.peak AS peak_nav
    FROM trough t JOIN d ON d.portfolio_id = t.portfolio_id AND d.valuation_date = t.trough_date
)
SELECT r.portfolio_id,
       (SELECT min(s.valuation_date) FROM s WHERE s.portfolio_id = r.portfolio_id AND s.valuation_date <= r.trough_date
                                              AND s.nav = r.peak_nav) AS peak_date,
       r.peak_nav, r.trough_date, r.trough_nav, r.max_drawdown
FROM trough_row r

-- Valuation-period NAV return against BM_SP500 compounded over the same dates.
WITH periods AS (
    SELECT portfolio_id, valuation_date,
           lag(valuation_date) OVER (PARTITION BY portfolio_id ORDER BY valuation_date ASC NULLS LAST) AS prev_valuation_date,
           nav_return_pct
    FROM int_valuation_enriched
), bench AS (
    SELECT benchmark_date, CAST(return_mtd AS DOUBLE) AS r FROM stg_benchmarks
    WHERE benchmark_id = 'BM_SP500' AND return_mtd IS NOT NULL
), hits AS (
    SELECT p.portfolio_id, p.valuation_date, product(1 + b.r) - 1 AS benchmark_return, count(*) AS benchmark_points
    FROM periods p JOIN bench b ON b.benchmark_date > p.prev_valuation_date AND b.benchmark_date <= p.valuation_date
    GROUP BY p.portfolio_id, p.valuation_date
)
SELECT p.portfolio_id, p.valuation_date, p.prev_valuation_date, p.nav_return_pct, h.benchmark_return,
       coalesce(h.benchmark_points, 0) AS benchmark_points, p.nav_return_pct - h.benchmark_return AS excess_return
FROM periods p LEFT JOIN hits h ON h.portfolio_id = p.portfolio_id AND h.valuation_date = p.valuation_date
WHERE p.nav_return_pct IS NOT NULL

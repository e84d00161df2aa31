-- Benchmarks on calendar dates with rolling compounded returns over 3, 6 and 12 rows, volatility and mean.
WITH joined AS (
    SELECT b.*, d.fiscal_year, d.is_quarter_end, d.is_year_end, CAST(b.return_mtd AS DOUBLE) AS r
    FROM stg_benchmarks b JOIN stg_dates d ON d.date_day = b.benchmark_date
)
SELECT benchmark_id, benchmark_name, benchmark_date, return_daily, return_mtd, return_ytd, benchmark_level,
       benchmark_fiscal_quarter, fiscal_year, is_quarter_end, is_year_end,
       CASE WHEN count(r) OVER w3 > 0 AND count(CASE WHEN r <= -1 THEN 1 END) OVER w3 = 0
            THEN product(1 + r) OVER w3 - 1 END AS rolling_3m_return,
       CASE WHEN count(r) OVER w6 > 0 AND count(CASE WHEN r <= -1 THEN 1 END) OVER w6 = 0
            THEN product(1 + r) OVER w6 - 1 END AS rolling_6m_return,
       CASE WHEN count(r) OVER w12 > 0 AND count(CASE WHEN r <= -1 THEN 1 END) OVER w12 = 0
            THEN product(1 + r) OVER w12 - 1 END AS rolling_12m_return,
       stddev_samp(r) OVER w12 AS rolling_12m_volatility,
       avg(r) OVER w12 AS rolling_12m_avg_return,
       lag(benchmark_level) OVER (PARTITION BY benchmark_id ORDER BY benchmark_date) AS prev_benchmark_level
FROM joined
WINDOW w3 AS (PARTITION BY benchmark_id ORDER BY benchmark_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w6 AS (PARTITION BY benchmark_id ORDER BY benchmark_date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
       w12 AS (PARTITION BY benchmark_id ORDER BY benchmark_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)

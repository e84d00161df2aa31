-- Benchmark observations with fiscal quarter.
SELECT DISTINCT
    benchmark_id, benchmark_name, benchmark_date, return_daily, return_mtd, return_ytd, benchmark_level,
    CASE WHEN month(benchmark_date) BETWEEN 7 AND 9 THEN 'Q1'
         WHEN month(benchmark_date) BETWEEN 10 AND 12 THEN 'Q2'
         WHEN month(benchmark_date) BETWEEN 1 AND 3 THEN 'Q3'
         WHEN month(benchmark_date) BETWEEN 4 AND 6 THEN 'Q4' END AS benchmark_fiscal_quarter
FROM raw_benchmarks

-- Sector attribution with the BM_SP500 same-date and rolling returns, active return and portfolio return.
SELECT a.*, b.benchmark_name, b.return_mtd AS benchmark_return, b.rolling_3m_return AS benchmark_3m_return,
       b.rolling_12m_return AS benchmark_12m_return,
       CASE WHEN a.total_portfolio_mv IS NULL OR a.total_portfolio_mv = 0 THEN 0.0
            ELSE CAST(a.sector_ugl AS DOUBLE) / CAST(a.total_portfolio_mv AS DOUBLE)
                 - coalesce(CAST(b.return_mtd AS DOUBLE), 0.0) * a.sector_weight END AS sector_active_return,
       CASE WHEN a.total_portfolio_mv <> 0
            THEN CAST(a.total_portfolio_ugl AS DOUBLE) / CAST(a.total_portfolio_mv AS DOUBLE) ELSE 0.0 END AS portfolio_return
FROM int_portfolio_attribution a
LEFT JOIN int_benchmark_returns b ON b.benchmark_date = a.position_date AND b.benchmark_id = 'BM_SP500'

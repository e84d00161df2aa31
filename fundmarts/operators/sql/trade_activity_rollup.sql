-- Monthly settled trading totals by portfolio, fund, month and overall.
WITH t AS (
    SELECT p.fund_id, s.portfolio_id, make_date(year(s.trade_date), month(s.trade_date), 1) AS month,
           s.notional_amount, s.commission
    FROM stg_trades s JOIN stg_portfolios p ON p.portfolio_id = s.portfolio_id
)
SELECT 'portfolio' AS level, fund_id, portfolio_id, month, count(*) AS num_trades, sum(notional_amount) AS notional,
       sum(commission) AS commissions FROM t GROUP BY fund_id, portfolio_id, month
UNION ALL
SELECT 'fund', fund_id, NULL, month, count(*), sum(notional_amount), sum(commission) FROM t GROUP BY fund_id, month
UNION ALL
SELECT 'month', NULL, NULL, month, count(*), sum(notional_amount), sum(commission) FROM t GROUP BY month
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), sum(notional_amount), sum(commission) FROM t

-- Settled volume per counterparty with attributes, share of the total and rank.
WITH per AS (
    SELECT counterparty_id, count(*) AS num_trades, sum(abs(notional_amount)) AS gross_notional,
           sum(notional_amount) AS net_notional
    FROM stg_trades GROUP BY counterparty_id
), attrs AS (
    SELECT DISTINCT counterparty_id, counterparty_name, credit_rating, is_active FROM raw_counterparties
)
SELECT per.counterparty_id, a.counterparty_name, a.credit_rating, a.is_active, per.num_trades, per.gross_notional,
       per.net_notional,
       CASE WHEN (SELECT sum(gross_notional) FROM per) <> 0
            THEN CAST(per.gross_notional AS DOUBLE) / CAST((SELECT sum(gross_notional) FROM per) AS DOUBLE) ELSE 0.0 END AS share,
       CAST(rank() OVER (ORDER BY per.gross_notional DESC NULLS LAST) AS INTEGER) AS exposure_rank
FROM per LEFT JOIN attrs a ON a.counterparty_id = per.counterparty_id

-- Current cashflows: each cashflow id's delivery with the greatest load time.
SELECT DISTINCT c.* FROM raw_cashflows c
WHERE c.loaded_at = (SELECT max(x.loaded_at) FROM raw_cashflows x WHERE x.cashflow_id = c.cashflow_id)

-- Active counterparties.
SELECT DISTINCT counterparty_id, counterparty_name, counterparty_type, country, credit_rating, is_active
FROM raw_counterparties
WHERE is_active IS TRUE

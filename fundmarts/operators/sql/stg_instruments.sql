-- Instrument master with days to maturity as of today and a liquidity class.
SELECT DISTINCT
    instrument_id, instrument_name, instrument_type, sector, currency, exchange, issuer, maturity_date,
    CAST(maturity_date - current_date AS INTEGER) AS days_to_maturity,
    CASE WHEN instrument_type IN ('equity', 'futures') THEN 'liquid'
         WHEN instrument_type IN ('corporate_bond', 'government_bond', 'sovereign_bond', 'leveraged_loan') THEN 'semi_liquid'
         WHEN instrument_type IN ('private_equity', 'venture_capital', 'real_estate', 'real_estate_debt', 'infrastructure') THEN 'illiquid'
         ELSE 'other' END AS liquidity_class
FROM raw_instruments

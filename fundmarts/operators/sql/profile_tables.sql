-- Row count and declared columns of each raw table, read from the catalog.
WITH counts AS (
    SELECT 'raw_portfolios' AS table_name, count(*) AS row_count FROM raw_portfolios
    UNION ALL SELECT 'raw_positions' AS table_name, count(*) AS row_count FROM raw_positions
    UNION ALL SELECT 'raw_trades' AS table_name, count(*) AS row_count FROM raw_trades
    UNION ALL SELECT 'raw_instruments' AS table_name, count(*) AS row_count FROM raw_instruments
    UNION ALL SELECT 'raw_counterparties' AS table_name, count(*) AS row_count FROM raw_counterparties
    UNION ALL SELECT 'raw_cashflows' AS table_name, count(*) AS row_count FROM raw_cashflows
    UNION ALL SELECT 'raw_valuations' AS table_name, count(*) AS row_count FROM raw_valuations
    UNION ALL SELECT 'raw_benchmarks' AS table_name, count(*) AS row_count FROM raw_benchmarks
    UNION ALL SELECT 'raw_fund_structures' AS table_name, count(*) AS row_count FROM raw_fund_structures
    UNION ALL SELECT 'raw_dates' AS table_name, count(*) AS row_count FROM raw_dates
)
SELECT c.table_name, n.row_count, CAST(c.ordinal_position AS INTEGER) AS column_position, c.column_name,
       CASE WHEN c.data_type = 'VARCHAR' THEN 'string'
            WHEN c.data_type = 'INTEGER' THEN 'int'
            WHEN c.data_type = 'BOOLEAN' THEN 'boolean'
            WHEN c.data_type = 'DATE' THEN 'date'
            WHEN c.data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            ELSE replace(lower(c.data_type), ' ', '') END AS data_type,
       TRUE AS is_nullable
FROM information_schema.columns c JOIN counts n ON n.table_name = c.table_name

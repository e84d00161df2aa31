-- Calendar rows whose stored fiscal labels disagree with a fiscal year starting 1 July.
WITH expected AS (
    SELECT date_day, fiscal_quarter, fiscal_year,
           CASE WHEN month(date_day) >= 7 THEN year(date_day) + 1 ELSE year(date_day) END AS fy,
           CASE WHEN month(date_day) >= 7 THEN (month(date_day) - 7) // 3 + 1 ELSE (month(date_day) - 1) // 3 + 3 END AS fq
    FROM raw_dates
)
SELECT date_day, fiscal_quarter, 'Q' || fq || ' FY' || fy AS expected_quarter, fiscal_year, 'FY' || fy AS expected_year
FROM expected
WHERE fiscal_quarter IS DISTINCT FROM ('Q' || fq || ' FY' || fy) OR fiscal_year IS DISTINCT FROM ('FY' || fy)

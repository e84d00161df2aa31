-- Calendar with month and quarter starts; one row per raw row.
SELECT
    date_day, is_business_day, is_month_end, is_quarter_end, is_year_end, fiscal_quarter, fiscal_year,
    make_date(year(date_day), month(date_day), 1) AS month_start,
    make_date(year(date_day), 3 * ((month(date_day) - 1) // 3) + 1, 1) AS quarter_start,
    CAST(month(date_day) AS INTEGER) AS calendar_month,
    CAST(year(date_day) AS INTEGER) AS calendar_year
FROM raw_dates

SELECT 11000::BIGINT AS calendar_days, DATE '2010-01-01' AS first_date, DATE '2040-02-12' AS last_date,
    count(DISTINCT date_key) FILTER (in_calendar) AS days_with_sales,
    min(date_key) FILTER (in_calendar) AS first_sale_date, max(date_key) FILTER (in_calendar) AS last_sale_date,
    count(*) FILTER (date_key < DATE '2010-01-01') AS lines_before,
    count(*) FILTER (date_key > DATE '2040-02-12') AS lines_after
FROM sale

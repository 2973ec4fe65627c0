WITH volume AS (
    SELECT d.table_name, date_key, count(row_id) AS row_count
    FROM (
        SELECT table_name,
            unnest(generate_series(DATE '2010-01-01', DATE '2026-03-31', INTERVAL 1 DAY))::DATE AS date_key
        FROM source_table WHERE table_name NOT IN ('raw_products', 'raw_users', 'raw_employees')
    ) d LEFT JOIN source_key k ON k.table_name = d.table_name AND created_at::DATE = date_key GROUP BY ALL
), opening AS (
    SELECT table_name, min(date_key) AS opened FROM (
        FROM volume QUALIFY count(*) FILTER (row_count > 0) OVER (
            PARTITION BY table_name ORDER BY date_key ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING
        ) = 7
    ) GROUP BY ALL
), by_weekday AS (
    SELECT * EXCLUDE (opened), median(row_count) OVER earlier AS weekday_rows
    FROM volume JOIN opening USING (table_name) WHERE date_key >= opened
    WINDOW earlier AS (
        PARTITION BY table_name, isodow(date_key) ORDER BY date_key ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 4
), compared AS (
    SELECT * EXCLUDE (weekday_rows), weekday_rows * least(greatest(coalesce(
        median(row_count / nullif(weekday_rows, 0)) OVER (
            PARTITION BY table_name ORDER BY date_key ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
        ), 1), 0.5), 2) AS usual_rows
    FROM by_weekday
)
SELECT *, if(row_count < usual_rows, 'drop', 'surge') AS anomaly FROM compared
WHERE usual_rows > 0 AND (row_count * 1.75 <= usual_rows OR row_count >= usual_rows * 1.75)
    AND abs(row_count - usual_rows) > 4 * sqrt(row_count + usual_rows)

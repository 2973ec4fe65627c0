SELECT *, count(*) AS row_count FROM (
    SELECT 'raw_order_items' AS table_name, 'is_primary_item' AS column_name, is_primary_item::VARCHAR AS bad_value
    FROM raw_order_items WHERE is_primary_item NOT IN (0, 1)
    UNION ALL SELECT 'raw_website_sessions', 'is_repeat_session', is_repeat_session::VARCHAR
    FROM raw_website_sessions WHERE is_repeat_session NOT IN (0, 1)
    UNION ALL SELECT 'raw_website_sessions', 'device_type', device_type
    FROM raw_website_sessions WHERE device_type NOT IN ('desktop', 'mobile', 'tablet')
) GROUP BY ALL

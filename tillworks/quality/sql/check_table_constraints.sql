WITH edit AS (
    SELECT * FROM order_item_changes WHERE NOT is_deleted
), result (table_name, constraint_name, column_name, violations) AS (
    SELECT 'raw_orders', 'primary_key', 'order_id', count(order_id)
        FROM (SELECT order_id FROM raw_orders GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'order_item_changes', 'primary_key', 'order_item_id', count(order_item_id)
        FROM (SELECT order_item_id FROM edit GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'product_changes', 'primary_key', 'product_id', count(product_id)
        FROM (SELECT product_id FROM product_changes GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'raw_orders', 'not_null', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS('^order_id|created_at|items_purchased|_usd')) FROM raw_orders) ON *)
    UNION ALL SELECT 'order_item_changes', 'not_null', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS('order_item_id|created_at|is_primary_item|_usd')) FROM edit) ON *)
    UNION ALL SELECT 'product_changes', 'not_null', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS('^product_|created_at')) FROM product_changes) ON *)
    UNION ALL SELECT 'raw_orders', 'numeric_range', * FROM (UNPIVOT (
        SELECT count(COLUMNS('_usd')) - count(TRY_CAST(COLUMNS('_usd')::VARCHAR AS DECIMAL(6, 2)))
        FROM raw_orders) ON *)
    UNION ALL SELECT 'order_item_changes', 'numeric_range', * FROM (UNPIVOT (
        SELECT count(COLUMNS('_usd')) - count(TRY_CAST(COLUMNS('_usd')::VARCHAR AS DECIMAL(6, 2)))
        FROM edit) ON *)
    UNION ALL SELECT 'product_changes', 'max_length', 'product_name', count(*)
        FROM product_changes WHERE length(product_name) > 50
)
SELECT *, sum(violations) OVER (PARTITION BY table_name) = 0 AS loadable FROM result

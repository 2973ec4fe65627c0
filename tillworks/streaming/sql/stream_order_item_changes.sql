SELECT order_item_id, CASE
    WHEN is_deleted THEN 'deleted'
    WHEN order_item_id IN (SELECT order_item_id FROM line) THEN 'updated' ELSE 'inserted' END AS outcome,
    change_id AS last_change_id, count(*) OVER (PARTITION BY order_item_id) AS change_count,
    CASE WHEN NOT is_deleted THEN COLUMNS('^(created_at|order_id|product_id|price_usd)$') END
FROM line_change
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at DESC, change_id DESC) = 1

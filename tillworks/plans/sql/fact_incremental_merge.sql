WITH arrival AS (
    SELECT order_item_id, is_line, CASE
        WHEN created_at < DATE '2026-01-01' THEN 1
        WHEN created_at < DATE '2026-02-01' THEN 2
        WHEN created_at < DATE '2026-03-01' THEN 3 ELSE 4 END AS load_no
    FROM (
        SELECT order_item_id, created_at, true AS is_line FROM line
        UNION ALL SELECT order_item_id, created_at, false FROM refund
    )
)
SELECT order_item_id, order_id, date_key, refund_amount_usd, net_revenue_usd, net_profit_usd, has_refund,
    max(load_no) FILTER (is_line) AS first_load, max(load_no) AS last_load
FROM sale JOIN arrival USING (order_item_id) GROUP BY ALL

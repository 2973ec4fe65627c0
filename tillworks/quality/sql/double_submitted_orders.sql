SELECT order_id, user_id, lag(order_id) OVER alike AS previous_order_id,
    (epoch_us(created_at) - epoch_us(lag(created_at) OVER alike)) // 1000000 AS gap_seconds, price_usd
FROM order_header JOIN (
    SELECT order_id, list(product_id ORDER BY product_id) AS content FROM line WHERE product_id IS NOT NULL GROUP BY ALL
) USING (order_id)
WHERE user_id IS NOT NULL
WINDOW alike AS (PARTITION BY user_id, content ORDER BY created_at, order_id)
QUALIFY created_at <= lag(created_at) OVER alike + INTERVAL 60 SECOND

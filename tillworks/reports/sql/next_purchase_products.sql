WITH bought AS (
    SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY day) AS visit,
        count(*) OVER (PARTITION BY product_id) AS purchases
    FROM (
        SELECT DISTINCT user_id, o.created_at::DATE AS day, product_id
        FROM raw_order_items JOIN raw_orders o USING (order_id) WHERE user_id IS NOT NULL AND product_id IS NOT NULL
    )
)
SELECT a.product_id, b.product_id AS next_product_id, count(*) AS follow_count,
    count(DISTINCT a.user_id) AS customer_count, avg(b.day - a.day) AS mean_days, a.purchases AS purchase_count,
    count(*) / a.purchases AS follow_rate
FROM bought a JOIN bought b ON a.user_id = b.user_id AND b.visit = a.visit + 1
GROUP BY a.product_id, b.product_id, a.purchases HAVING customer_count >= 2

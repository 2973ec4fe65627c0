WITH edit AS (
    SELECT product_id, product_name FROM product_changes
    WHERE product_id IS NOT NULL AND created_at IS NOT NULL AND length(product_name) <= 50
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
), corrected AS (
    SELECT l.*, product_name, user_id, o.order_id IS NOT NULL AS in_fact, coalesce(paid, 0) AS paid_back
    FROM merged_line l
    JOIN (FROM edit UNION ALL SELECT product_id, product_name FROM raw_products ANTI JOIN edit USING (product_id))
        USING (product_id)
    LEFT JOIN raw_orders o ON o.order_id = l.order_id
    LEFT JOIN (SELECT order_item_id, sum(refund_amount_usd) AS paid FROM refund GROUP BY 1) USING (order_item_id)
)
SELECT date_trunc('month', created_at)::DATE AS month, product_name, sum(price_usd)::DECIMAL(22, 2) AS total_revenue,
    count(DISTINCT order_id) AS order_count, count(*) AS total_items_sold, count(*) FILTER (in_fact) AS fact_units,
    count(DISTINCT user_id) AS customer_count, (sum(paid_back) FILTER (in_fact))::DECIMAL(22, 2) AS refunds,
    (sum(price_usd - cogs_usd - paid_back) FILTER (in_fact))::DECIMAL(22, 2) AS net_profit
FROM corrected GROUP BY 1, 2

WITH booking AS (
    SELECT product_id, date_key, 1 AS unit, price_usd, cogs_usd FROM sale
    UNION ALL BY NAME
    SELECT product_id, coalesce(r.created_at::DATE, date_key) AS date_key, r.refund_amount_usd
    FROM sale JOIN refund r USING (order_item_id) WHERE r.refund_amount_usd IS NOT NULL
), daily AS (
    SELECT product_id, date_key, count(unit) AS units, coalesce(sum(price_usd), 0) AS revenue,
        coalesce(sum(cogs_usd), 0) AS cogs, coalesce(sum(refund_amount_usd), 0) AS refunds_issued,
        revenue - refunds_issued AS net_revenue
    FROM booking WHERE product_id IS NOT NULL GROUP BY product_id, date_key
)
SELECT *, sum(net_revenue) OVER (PARTITION BY product_id ORDER BY date_key) AS net_revenue_to_date FROM daily

WITH aged AS (
    SELECT s.order_item_id, month, horizon_days, price_usd,
        sum(r.refund_amount_usd) FILTER (r.created_at::DATE - date_key <= horizon_days) AS paid_back
    FROM (SELECT *, unnest([7, 14, 30, 60, 90, 180]) AS horizon_days FROM sale) s
    LEFT JOIN refund r USING (order_item_id) GROUP BY ALL
)
SELECT month AS sale_month, horizon_days, sum(price_usd) AS revenue, coalesce(sum(paid_back), 0) AS refunded,
    count(*) FILTER (paid_back > 0) AS refunded_lines, refunded::DOUBLE / nullif(revenue, 0)::DOUBLE AS refunded_share
FROM aged GROUP BY month, horizon_days

SELECT order_item_id, price_usd, sum(refund_amount_usd) AS refunded_usd, refunded_usd - price_usd AS excess_usd,
    count(*) AS refund_count, max(r.created_at) AS last_refund_at
FROM (SELECT DISTINCT * FROM refund WHERE refund_amount_usd IS NOT NULL) r JOIN line USING (order_item_id)
GROUP BY order_item_id, price_usd HAVING refunded_usd > price_usd

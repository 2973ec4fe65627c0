SELECT order_item_id, 'negative' AS violation, price_usd, refund_amount_usd FROM sale WHERE refund_amount_usd < 0
UNION ALL
SELECT order_item_id, 'exceeds_price', price_usd, refund_amount_usd FROM sale WHERE refund_amount_usd > price_usd

SELECT order_item_id, price_usd, refund_amount_usd FROM sale WHERE refund_amount_usd > price_usd

SELECT order_item_id, refund_amount_usd FROM sale WHERE refund_amount_usd < 0

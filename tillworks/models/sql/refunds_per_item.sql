SELECT order_item_id, sum(refund_amount_usd)::DECIMAL(22, 2) AS refund_amount_usd FROM refund GROUP BY ALL

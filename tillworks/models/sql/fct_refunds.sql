SELECT DISTINCT order_item_refund_id, order_item_id, order_id, user_id, product_id, date_key AS sale_date,
    r.created_at::DATE AS refund_date, (refund_date - sale_date)::INT AS days_to_refund, r.refund_amount_usd
FROM refund r LEFT JOIN sale USING (order_item_id)

SELECT order_item_id, order_id, outcome,
    CASE WHEN outcome = 'published' THEN price_usd - paid_back END::DECIMAL(12, 2) AS net_revenue_usd
FROM screened_line

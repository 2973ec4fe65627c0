SELECT user_id, created_at AS signed_up_at, shipping_country, shipping_state,
    coalesce(placed, 0) AS order_count, first_order_at, last_order_at, first_product_id,
    coalesce(sold, 0) AS units, coalesce(net, 0) AS lifetime_net_revenue
FROM raw_users
LEFT JOIN (
    SELECT user_id, count(*) AS placed, min(created_at) AS first_order_at, max(created_at) AS last_order_at,
        first(primary_product_id ORDER BY created_at, order_id) AS first_product_id
    FROM raw_orders GROUP BY ALL
) USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS sold, sum(net_revenue_usd) AS net FROM sale GROUP BY ALL) USING (user_id)

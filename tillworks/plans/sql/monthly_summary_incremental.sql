SELECT date_trunc('month', created_at)::DATE AS month, product_name,
    coalesce(sum(price_usd) FILTER (is_old), 0) AS old_revenue,
    coalesce(sum(price_usd) FILTER (NOT is_old), 0) AS new_revenue,
    count(DISTINCT order_id) FILTER (is_old) AS old_orders, count(DISTINCT order_id) FILTER (NOT is_old) AS new_orders,
    count(*) FILTER (is_old) AS old_units, count(*) FILTER (NOT is_old) AS new_units
FROM (
    SELECT true AS is_old, created_at, order_id, product_id, price_usd FROM line
    UNION ALL SELECT false, created_at, order_id, product_id, price_usd FROM merged_line
) JOIN product USING (product_id)
GROUP BY ALL HAVING old_revenue <> new_revenue OR old_orders <> new_orders OR old_units <> new_units

SELECT *, attach_orders / primary_orders AS attach_rate FROM (
    SELECT primary_product_id, product_id AS addon_product_id, count(DISTINCT order_id) AS attach_orders,
        count(*) AS addon_units, sum(price_usd) AS addon_revenue
    FROM sale WHERE NOT is_primary_item AND product_id IS NOT NULL GROUP BY ALL
) JOIN (
    SELECT primary_product_id, count(DISTINCT order_id) AS primary_orders FROM sale GROUP BY ALL
) USING (primary_product_id)

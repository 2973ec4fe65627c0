SELECT product_name, sum(net_revenue_usd) AS net_revenue, count(DISTINCT order_id) AS order_count, count(*) AS units
FROM sale JOIN product USING (product_id) WHERE date_key >= DATE '2025-12-31'
GROUP BY ALL ORDER BY net_revenue DESC NULLS LAST, product_name LIMIT 5

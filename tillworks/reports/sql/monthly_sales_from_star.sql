SELECT month, product_name, sum(price_usd) AS total_revenue, count(DISTINCT order_id) AS order_count
FROM sale JOIN product USING (product_id) GROUP BY ALL

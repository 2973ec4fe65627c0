SELECT month, product_name, total_revenue AS summary_revenue, star_revenue, order_count AS summary_orders,
    star_orders, coalesce(total_revenue, 0) - coalesce(star_revenue, 0) AS revenue_gap
FROM month_total LEFT JOIN (
    SELECT month, product_name, sum(price_usd) AS star_revenue, count(DISTINCT order_id) AS star_orders
    FROM sale JOIN product USING (product_id) GROUP BY ALL
) USING (month, product_name)
WHERE total_revenue IS DISTINCT FROM star_revenue OR order_count IS DISTINCT FROM star_orders

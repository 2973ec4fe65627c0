SELECT d.product_id, d.date_key, sum(price_usd) AS revenue_90d, count(*) AS units_90d,
    count(DISTINCT order_id) AS orders_90d, count(DISTINCT user_id) AS customers_90d
FROM (SELECT DISTINCT product_id, date_key FROM sale) d
JOIN sale s ON s.product_id = d.product_id AND s.date_key BETWEEN d.date_key - 90 AND d.date_key
GROUP BY ALL

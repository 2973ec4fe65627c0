SELECT product_id, product_name, year(date_key)::INT AS year, month(date_key)::INT AS month,
    isodow(date_key) > 5 AS is_weekend, sum(price_usd) AS revenue, count(DISTINCT order_id) AS order_count,
    count(*) AS units, count(DISTINCT user_id) AS customer_count
FROM sale JOIN product USING (product_id) WHERE in_calendar GROUP BY ALL

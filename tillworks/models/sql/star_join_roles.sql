SELECT order_item_id, order_id, date_key, year(day)::INT AS year, quarter(day)::INT AS quarter,
    month(day)::INT AS month, strftime(day, '%a') AS day_name, isodow(day) > 5 AS is_weekend,
    s.product_id, own.product_name, primary_product_id, headline.product_name AS primary_product_name, net_revenue_usd
FROM (SELECT *, CASE WHEN in_calendar THEN date_key END AS day FROM sale) s
LEFT JOIN product own ON own.product_id = s.product_id
LEFT JOIN product headline ON headline.product_id = s.primary_product_id

SELECT * FROM month_total ORDER BY month DESC, product_name LIMIT 10

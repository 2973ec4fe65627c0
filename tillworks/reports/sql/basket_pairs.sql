SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL HAVING count(*) >= 2

SELECT order_item_id, 'date_key' AS column_name, order_id, date_key::VARCHAR AS missing_value
FROM sale WHERE NOT in_calendar
UNION ALL SELECT order_item_id, 'product_id', order_id, product_id::VARCHAR
FROM sale ANTI JOIN product USING (product_id) WHERE product_id IS NOT NULL
UNION ALL SELECT order_item_id, 'primary_product_id', order_id, primary_product_id::VARCHAR
FROM sale ANTI JOIN product ON product.product_id = primary_product_id WHERE primary_product_id IS NOT NULL

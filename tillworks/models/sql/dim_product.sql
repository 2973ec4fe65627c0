SELECT * EXCLUDE (created_at) RENAME (description AS product_description), created_at AS product_created_at
FROM raw_products

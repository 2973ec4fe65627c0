WITH state AS (
    SELECT * FROM raw_products
    UNION ALL BY NAME
    SELECT * FROM product_changes
    WHERE product_id IS NOT NULL AND created_at IS NOT NULL AND length(product_name) <= 50
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT product_id, product_name, description AS product_description, created_at AS product_created_at,
    changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST) AS valid_to,
    valid_to IS NULL AS is_current
FROM state

WITH winner AS (
    SELECT * FROM product_changes
    WHERE product_id IS NOT NULL AND created_at IS NOT NULL AND length(product_name) <= 50
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT product_id, product_name, description AS product_description, created_at AS product_created_at,
    if(product_id IN (SELECT product_id FROM raw_products), 'updated', 'inserted') AS outcome
FROM winner
UNION ALL
SELECT product_id, product_name, description, created_at, 'kept' FROM raw_products ANTI JOIN winner USING (product_id)

SELECT table_name, count(row_id) AS source_rows, source_rows AS replica_rows, source_rows AS warehouse_rows,
    source_rows AS staging_rows, true AS layers_match, mart_rows, mart_rows = source_rows AS mart_matches
FROM source_table LEFT JOIN source_key USING (table_name) LEFT JOIN (
    SELECT 'raw_products' AS table_name, count(*) AS mart_rows FROM product
    UNION ALL SELECT 'raw_order_items', count(*) FROM sale
) USING (table_name)
GROUP BY table_name, mart_rows

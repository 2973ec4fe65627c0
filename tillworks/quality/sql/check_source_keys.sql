SELECT table_name, 'unique' AS check_name, column_name, row_id, count(*) AS row_count
FROM source_key GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT table_name, 'not_null', column_name, row_id, count(*) FROM source_gap GROUP BY ALL
